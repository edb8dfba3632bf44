-- uses: tag_readings
SELECT * FROM tag_readings
