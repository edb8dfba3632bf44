"""SparkSession builders with settings tuned for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has the statistics needed for data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The jobs share most of their stages, and generated code is only fast after JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming state on disk so a large backlog does not have to fit in executor heap memory.
    _STATE_PROVIDER_SETTING: f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    # With isolation enabled, every session cloned for streaming or caching recompiles the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the plan description after every stage, and the default mode is verbose.
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without its native library, Hadoop spawns a process for every local file it creates; vfork reduces that overhead.
_LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"


def build_session(
    app_name: str = "fluewatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master specified by `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for the given number of cores."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        _STATE_PROVIDER_SETTING: f"{_STATE_PACKAGE}.HDFSBackedStateStoreProvider",
        # Listing local directories on the driver is faster than launching a parallel listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    return build_session(settings={**local_settings, **(settings or {})})
