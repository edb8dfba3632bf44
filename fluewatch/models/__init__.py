"""Statistical and machine learning models for devices and sensors."""
