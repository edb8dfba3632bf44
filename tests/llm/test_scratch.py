"""Tests for cleanup of the shared scratch directory, atomic file writes and row key generation."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fluewatch.llm.rows import wrap_rows_with_key
from fluewatch.llm.scratch import stored, run_materialized_steps
from fluewatch.llm.shared_files import whole_file
from tests.llm.corpora import collect_multiset


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialized_steps_retain_only_the_next_input_table(spark):
    source_df = stored(spark.range(3))
    table_dirs = []
    existing_dirs_per_step = []

    def step(df):
        table_dirs.append(get_table_dir(df))
        existing_dirs_per_step.append(
            [table_dir for table_dir in table_dirs[1:] if table_dir.exists()]
        )
        output_df = stored(df.select((F.col("id") + 10).alias("id")))
        table_dirs.append(get_table_dir(output_df))
        return output_df

    result_df = run_materialized_steps(source_df, [step] * 3)
    assert sorted(collect_multiset(result_df, "id")) == [(30,), (31,), (32,)]
    assert existing_dirs_per_step == [[], [table_dirs[2]], [table_dirs[4]]]
    assert [table_dir for table_dir in table_dirs if table_dir.exists()] == [
        get_table_dir(source_df)
    ]


def test_failed_step_cleans_up_without_affecting_later_tables(spark):
    table_dirs = []

    def failing_step(df):
        table_dirs.extend([get_table_dir(df), get_table_dir(stored(df))])
        raise RuntimeError("stopped by the test")

    with pytest.raises(RuntimeError, match="stopped by the test"):
        run_materialized_steps(spark.range(3), [lambda df: df, failing_step])
    assert stored(spark.range(3)).count() == 3
    assert not any(table_dir.parent.exists() for table_dir in table_dirs)


def test_failed_write_preserves_existing_file_and_removes_temp_file(tmp_path):
    uri = (tmp_path / "file").as_uri()
    with whole_file(uri) as stream:
        stream.write(b"whole")
    with pytest.raises(RuntimeError, match="stopped by the test"), whole_file(
        uri
    ) as stream:
        stream.write(b"half")
        raise RuntimeError("stopped by the test")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


@pytest.mark.parametrize(
    "kind, ids",
    [("string", ["a", "1", "01"]), ("double", [1.25, 1.5, 2.0]), ("int", [3, 1, 2])],
)
def test_row_keys_are_unique_for_any_id_type(spark, kind, ids):
    rows = wrap_rows_with_key(
        spark.createDataFrame([(doc_id,) for doc_id in ids], f"doc_id {kind}"), "doc_id"
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(ids) and len(
        {row.key for row in rows}
    ) == len(ids)
