import json
import os
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from fluewatch.session import create_local_session
from fluewatch.sources.files import HadoopDirectory
from fluewatch.sources.store import TableStore
from tests.plants import build_single_stack_catalog
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    # A zone with a quarter-hour offset and daylight saving exposes results that depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "8g",
    }
    session = create_local_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def reopen(spark, output_dir):
    """Return a function that opens a fresh `TableStore` on the output directory, as a new run would."""
    return lambda: TableStore(spark, output_dir)


@pytest.fixture
def stack(tmp_path_factory):
    """Return a function that writes the single-stack input tables, with optional overrides, to a new directory."""
    return lambda **overrides: write_inputs(
        tmp_path_factory.mktemp("in"), **build_single_stack_catalog() | overrides
    )


@pytest.fixture
def configure(spark):
    """Provide a function that sets Spark session options, and restore them after the test."""
    originals = {}

    def set_options(options):
        for name, value in options.items():
            originals.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in reversed(originals.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_at_commit():
    """Return a context manager that injects a failure at the nth commit and asserts that the job fails.

    The failure occurs when the data files are written but not yet visible or, with `after`, just after the commit.
    """

    @contextmanager
    def inject_failure(nth: int, after: bool = False):
        original_create_text = HadoopDirectory.create_text
        commit_counter = count(1)

        def failing_create_text(directory, name, text):
            should_fail = name.endswith(".json") and next(commit_counter) == nth
            if after or not should_fail:
                original_create_text(directory, name, text)
            if should_fail:
                raise RuntimeError("stopped by the test")

        with patch.object(
            HadoopDirectory, "create_text", failing_create_text
        ), pytest.raises(Exception, match="stopped by the test"):
            yield

    return inject_failure


@pytest.fixture
def overtaken():
    """Return a context manager that runs one concurrent writer just before each commit, until all `writers` have run."""

    @contextmanager
    def inject_concurrent_writers(*writers):
        original_commit = TableStore.commit
        pending_writers = list(writers)

        def commit_after_concurrent_write(store, *writes, **kwargs):
            if pending_writers:
                with patch.object(TableStore, "commit", original_commit):
                    pending_writers.pop(0)()
            original_commit(store, *writes, **kwargs)

        with patch.object(TableStore, "commit", commit_after_concurrent_write):
            yield
        assert not pending_writers

    return inject_concurrent_writers


@pytest.fixture
def rows_moved(spark, tmp_path_factory):
    """Return a context manager that counts the rows `read`, `shuffled` and `written` by tasks, from Spark's event log."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    @contextmanager
    def capture_row_counts():
        log_dir = tmp_path_factory.mktemp("events")
        row_counts = Counter()
        log_conf = (
            spark_context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener_args = (
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args)
        spark_context.listenerBus().waitUntilEmpty()
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            yield row_counts
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_bytes().splitlines())
        for task_metrics in (
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ):
            row_counts["read"] += task_metrics["Input Metrics"]["Records Read"]
            row_counts["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            row_counts["written"] += task_metrics["Output Metrics"]["Records Written"]

    return capture_row_counts
