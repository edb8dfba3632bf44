"""Intermediate tables materialized in the session's shared directory, so they survive executor loss."""

from collections.abc import Callable, Sequence
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fluewatch.plans.lineage import new_scratch_dir
from fluewatch.sources.files import HadoopDirectory

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}

# Scratch space for the intermediate tables of the current `run_materialized_steps` step.
_step_scratch: ContextVar["Scratch | None"] = ContextVar("step_scratch", default=None)


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back, cleaning up its upstream shuffle files."""
    spark = df.sparkSession
    scratch = _step_scratch.get()
    path = path or (scratch.new_path() if scratch else new_scratch_dir(spark, "table"))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager that stores temporary tables in a new directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        parent, _, self._name = new_scratch_dir(spark, "scratch").rpartition("/")
        self._parent = HadoopDirectory(spark, parent)
        self._tables = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._parent.remove(self._name)

    def new_path(self) -> str:
        self._tables += 1
        return f"{self._parent.path}/{self._name}/{self._tables}"

    def store(self, df: DataFrame) -> DataFrame:
        return stored(df, self.new_path())

    def keep_newest(self) -> None:
        """Delete all tables except the most recent one."""
        for table_id in range(1, self._tables):
            self._parent.remove(f"{self._name}/{table_id}")


def run_materialized_steps(
    df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `steps` in sequence, materializing each output, and return the final one.

    Once a step's output is written, the previous output and the step's intermediate tables are deleted.
    Peak disk usage is therefore that of the largest step, regardless of the number of steps.
    """
    *intermediate_steps, final_step = steps
    with Scratch(df.sparkSession) as scratch:
        for step in intermediate_steps:
            df = _materialize_step(step, df, scratch.new_path())
            scratch.keep_newest()
        return _materialize_step(
            final_step, df, new_scratch_dir(df.sparkSession, "table")
        )


def _materialize_step(
    step: Callable[[DataFrame], DataFrame], df: DataFrame, path: str
) -> DataFrame:
    with Scratch(df.sparkSession) as scratch:
        token = _step_scratch.set(scratch)
        try:
            return stored(step(df), path)
        finally:
            _step_scratch.reset(token)
