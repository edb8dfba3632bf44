"""Joins between a potentially skewed fact table and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from fluewatch.plans.lineage import checkpoint

# Session settings as (name, default): the broadcast size limit, and the target rows per task for a single key.
BROADCAST_BYTES_SETTING = ("spark.fluewatch.broadcastBytes", 64 * 1024 * 1024)
ROWS_PER_TASK_SETTING = ("spark.fluewatch.rowsPerTask", 1_000_000)

# Only the most frequent keys are salted. Any key beyond this limit holds at most 1/10,000 of the rows.
_MAX_SALTED_KEYS = 10_000
# Bloom filter size in 64-bit words, small enough to broadcast.
_BLOOM_FILTER_WORDS = 2**20 - 1


def get_size_limit(df: DataFrame, setting: tuple[str, int]) -> int:
    name, default = setting
    return int(df.sparkSession.conf.get(name, str(default)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if its measured size is within the limit; otherwise joins shuffle it.

    Spark's own size estimate for a join result is far too high to use for this decision.
    """
    df = checkpoint(df)
    return F.broadcast(df) if _fits_broadcast(df) else df


def lookup_join(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all rows of a skewed key to a single task.

    If the lookup table's measured size is small enough, it is broadcast to avoid shuffling `facts`.
    Otherwise skewed keys are salted, and inner and semi joins first drop most unmatched rows with a Bloom filter.
    """
    lookup = checkpoint(lookup)
    if _fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(join_keys), how)
    if how in ("inner", "left_semi"):
        facts = bloom_prefilter(facts, lookup, join_keys)
    return salted_join(facts, lookup, join_keys, how)


def bloom_prefilter(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Filter `facts`, without shuffling it, to the rows whose key is in `lookup` plus some false positives.

    The keys are broadcast as a bounded-size Bloom filter, so the false positive rate grows with the number of keys.
    """
    if facts.select(*join_keys).dtypes != lookup.select(*join_keys).dtypes:
        # Equal keys of different types have different hashes.
        return facts
    key_hash = F.xxhash64(*join_keys)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 48)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    bit_mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = checkpoint(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return facts.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def left_join_salting_nulls(
    left: DataFrame, right: DataFrame, join_key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left join on `join_key`, salting null keys, which never match, so they do not all land in one partition."""

    def salt_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.withColumn(
            "_spread", F.when(F.col(join_key).isNull(), F.hash(*columns)).otherwise(0)
        )

    return (
        salt_nulls(left, spread_by)
        .join(salt_nulls(right, [join_key]), [join_key, "_spread"], "left")
        .drop("_spread")
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the approximate size of `df` as a hash table is within the broadcast limit."""
    row_bytes = sum(
        (_estimate_bytes(df[f.name], f.dataType) for f in df.schema),
        F.lit(32).cast("long"),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_size_limit(
        df, BROADCAST_BYTES_SETTING
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StringType | BinaryType):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, StructType):
        return sum((_estimate_bytes(value[f.name], f.dataType) for f in data_type), 16)
    if isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        return 16 + F.coalesce(
            F.aggregate(
                value,
                zero,
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            ),
            zero,
        )
    return 16


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    history: DataFrame | None = None,
) -> DataFrame:
    """Join by salting the fact rows of each skewed key and replicating its lookup rows once per salt.

    Keys are counted by hash, which bounds the size of the broadcast list of skewed keys and lets null keys be
    salted too. Keys that are not on the list join normally, so the result is always complete.
    If given, `history` is used instead of `facts` as a cheaper source of key counts.
    """
    key_hash = F.xxhash64(*join_keys)
    history = facts if history is None else history
    skewed_keys = checkpoint(
        history.groupBy(key_hash.alias("_key_hash"))
        .agg(
            F.ceil(F.count("*") / get_size_limit(facts, ROWS_PER_TASK_SETTING)).alias(
                "_salts"
            )
        )
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_key_hash")
        .limit(_MAX_SALTED_KEYS)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(F.broadcast(skewed_keys), key_hash == F.col("_key_hash"), "left")
        return df.withColumn("_salt", salt).drop("_key_hash", "_salts")

    n_salts = F.coalesce("_salts", F.lit(1))
    # The partition ID spreads duplicate rows across salts. Unlike a random salt, it is stable across task retries.
    hashable_cols = (
        f"`{name}`" for name, data_type in facts.dtypes if "map<" not in data_type
    )
    salted_facts = with_salt(
        facts, F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), n_salts)
    )
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")
