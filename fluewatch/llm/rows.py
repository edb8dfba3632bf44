"""Helpers for passing input rows through an operator without name collisions with its intermediate columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fluewatch.llm.scratch import stored

_BITMAP_WORDS = 1 << 20


def wrap_rows(df: DataFrame, *required_columns: str) -> DataFrame:
    """Wrap each row in a `row` struct, also keeping `required_columns` at the top level."""
    return df.select(F.struct("*").alias("row"), *required_columns)


def wrap_rows_with_key(
    df: DataFrame, id_column: str, *required_columns: str
) -> DataFrame:
    """Wrap rows like `wrap_rows` and add a unique long `key` that is stable across reads.

    Uses `id_column` if its values are unique, non-null integers. Otherwise materializes a copy with surrogate keys.
    """
    id_counts = df.groupBy(id_column).agg(F.count("*").alias("copies"))
    has_integer_ids = isinstance(id_counts.schema[0].dataType, IntegralType)
    if (
        has_integer_ids
        and not id_counts.filter(
            F.col(id_column).isNull() | (F.col("copies") > 1)
        ).count()
    ):
        return wrap_rows(df, id_column, *required_columns).withColumn(
            "key", F.col(id_column).cast("long")
        )
    keyed_df = stored(wrap_rows(df).withColumn("key", F.monotonically_increasing_id()))
    return keyed_df.select(
        "row", *(f"row.{name}" for name in (id_column, *required_columns)), "key"
    )


def prefilter_by_key_bitmap(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose `key` is in `keys_df`, without shuffling `df`. May return false positives.

    The keys are broadcast as a bounded-size bitmap, so the false positive rate grows with the number of keys.
    """
    word_index = F.pmod(F.xxhash64(F.shiftright("key", 6)), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(key & 63))")
    bitmap = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    return df.join(
        bitmap,
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0),
        "left_semi",
    )


def opened(df: DataFrame, *result_columns: str) -> DataFrame:
    """Unwrap the `row` struct and append `result_columns`, which replace original columns of the same name."""
    replaced = {name.lower() for name in result_columns}
    original_columns = [
        name
        for name in df.schema["row"].dataType.fieldNames()
        if name.lower() not in replaced
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in original_columns), *result_columns
    )


def with_columns_evaluated_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so each is evaluated once per row.

    With `withColumns`, the optimizer may inline an expression into downstream filters and lambdas,
    where it would be re-evaluated for every array element.
    """
    return input_df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )
