"""Hard negative mining for contrastive training: find rows with another label that score nearly as high as a positive.

The search is exact. Candidates are hash-partitioned into shards and anchors into blocks, both of bounded size. Each
(shard, block) pair is handled by one task, which indexes the shard in an `RTree` and keeps each anchor's top k.
Only the partition counts are broadcast, and frequent labels or vectors do not cause skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.llm.batches import concat_ranges
from fluewatch.llm.rows import with_columns_evaluated_once
from fluewatch.llm.rtree import NO_MATCH, SCORE_LIMIT, RTree
from fluewatch.llm.scratch import Scratch, stored
from fluewatch.llm.shipping import ship_code
from fluewatch.plans.joins import lookup_join

_MATCH_SCHEMA = "anchor_key long, window long, key long, vec_id long, score long"
# With smaller shards, the cost of replicating anchors outweighs the extra parallelism.
_MIN_SHARD_SIZE = 1024
# Limits memory use: the search queue holds one interval per anchor for each pending bounding box.
_ANCHORS_PER_SEARCH = 4096


@dataclass(frozen=True)
class SearchGridConfig:
    """Approximate numbers of rows and anchors per task. These affect performance only, not results.

    Each side is also capped at `components` vector components, so memory use does not grow with dimensionality.
    """

    shard_rows: int = 65_536
    block_anchors: int = 65_536
    components: int = 2**22

    def cuts(
        self, n_rows: Column, n_anchors: Column, dim: Column, n_tasks: int
    ) -> list[Column]:
        """Return the `n_shards` and `n_blocks` columns. Rows are shuffled once per block, anchors once per shard."""

        def count_splits(n_vectors: Column, max_size: int) -> Column:
            return F.least(
                n_vectors,
                F.ceil(
                    n_vectors * F.greatest(F.lit(1 / max_size), dim / self.components)
                ),
            )

        n_shards = F.greatest(
            count_splits(n_rows, self.shard_rows),
            F.least(F.ceil(n_rows / _MIN_SHARD_SIZE), F.lit(n_tasks)),
        )
        return [
            n_shards.alias("n_shards"),
            count_splits(n_anchors, self.block_anchors).alias("n_blocks"),
        ]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    grid: SearchGridConfig = SearchGridConfig(),
) -> DataFrame:
    """For each (anchor, positive) pair, find the top negatives within a percentage range of the positive's score.

    `embeddings` has an integer vec_id, an embedding and a label. Each component x is quantised to floor(`scale` * x),
    and a row's score is its integer inner product with the anchor. Rows are ranked by descending score, then by ID.
    Positives are the top rows with the anchor's label, excluding the anchor. Negatives have a different label and
    score within `percent_range` (inclusive) of the positive's score, so a positive that scores below 0 has none.

    Returns anchor_id, positive_id, rank (1-based), negative_id, positive_score and negative_score.

    A row is dropped if its ID, label or vector is null, if a component is null or not finite, or if its norm is so
    large (2**31 after scaling) that scores could overflow. Shorter vectors are zero-padded. Rows are not
    deduplicated, other columns are ignored, and an empty input gives an empty result.
    """
    ship_code(embeddings.sparkSession)
    with Scratch(embeddings.sparkSession) as scratch:
        candidates = scratch.store(_quantise_embeddings(embeddings, is_anchor, scale))
        anchors = candidates.filter("is_anchor").withColumn(
            "windows", F.lit([-SCORE_LIMIT + 1, SCORE_LIMIT])
        )
        positives = _search_top_k(
            candidates, anchors, F.col("label"), "key", n_positives, grid
        )
        sorted_positives = F.sort_array(
            F.collect_list(F.struct("rank", "vec_id", "score"))
        ).alias("positives")
        positives = scratch.store(positives.groupBy("anchor_key").agg(sorted_positives))

        windows = F.flatten(
            F.transform(
                "positives.score", lambda score: _score_range(score, *percent_range)
            )
        )
        anchors = anchors.join(
            positives, F.col("key") == F.col("anchor_key")
        ).withColumn("windows", windows)
        negatives = _search_top_k(
            candidates, anchors, F.lit(0), "label", n_negatives, grid
        )
        triplets = negatives.join(
            anchors.selectExpr("anchor_key", "vec_id AS anchor_id", "positives"),
            "anchor_key",
        )
        positive = F.get("positives", F.col("window").cast("int"))
        return stored(
            triplets.select(
                "anchor_id",
                positive["vec_id"].alias("positive_id"),
                "rank",
                F.col("vec_id").alias("negative_id"),
                positive["score"].alias("positive_score"),
                F.col("score").alias("negative_score"),
            )
        )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    df = embeddings.select(
        F.col("vec_id").cast("long"), "label", "embedding", is_anchor.alias("is_anchor")
    )
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    df = with_columns_evaluated_once(
        df.dropna(subset=["vec_id", "label"]), scaled=scaled
    )
    # This overflow check also rejects vectors with a null, NaN or infinite component.
    is_valid = (
        F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
        < SCORE_LIMIT
    )
    vector = F.transform("scaled", lambda x: F.floor(x).cast("int"))
    key = F.monotonically_increasing_id()
    return df.filter(is_valid).select(
        key.alias("key"), "vec_id", "label", vector.alias("vector"), "is_anchor"
    )


def _score_range(score: Column, low_percent: int, high_percent: int) -> Column:
    def scale_and_floor(percent: int) -> Column:
        product = score.cast("decimal(20,0)") * percent
        return ((product - F.pmod(product, F.lit(100))) / 100).cast("long")

    return F.array(-scale_and_floor(-low_percent), scale_and_floor(high_percent))


def _search_top_k(
    candidates: DataFrame,
    anchors: DataFrame,
    pool: Column,
    exclusion_col: str,
    k: int,
    grid: SearchGridConfig,
) -> DataFrame:
    """Return the top `k` candidates in each of an anchor's score `windows`.

    Candidates must be in the same `pool` as the anchor and differ from it in `exclusion_col`.
    """
    columns = (
        pool.alias("pool"),
        "key",
        "vec_id",
        F.col(exclusion_col).alias("tag"),
        "vector",
    )
    combined = anchors.select(*columns, "windows").unionByName(
        candidates.select(*columns), allowMissingColumns=True
    )
    n_tasks = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_candidate = F.col("windows").isNull()
    size_exprs = grid.cuts(
        F.count_if(is_candidate), F.count("windows"), F.max(F.size("vector")), n_tasks
    )
    grid_sizes = combined.groupBy("pool").agg(*size_exprs).filter("n_blocks > 0")

    n_shards = F.col("n_shards")
    n_blocks = F.col("n_blocks")
    key_hash = F.xxhash64("key")
    shard = F.pmod(key_hash, n_shards)
    block = F.pmod(key_hash, n_blocks)
    candidate_cells = F.sequence(shard * n_blocks, (shard + 1) * n_blocks - 1)
    anchor_cells = F.sequence(block, n_shards * n_blocks - 1, n_blocks)
    cell = F.explode(F.when(is_candidate, candidate_cells).otherwise(anchor_cells))
    task = F.pmod(F.hash("pool") + F.col("cell"), F.lit(n_tasks)).cast("int")
    replicated = (
        lookup_join(combined, grid_sizes, ["pool"])
        .select(*combined.columns, cell.alias("cell"))
        .withColumn("task", task)
    )

    def search_cell(table: pa.Table) -> pa.Table:
        return _search_cell(table, k)

    matches = (
        replicated.repartitionById(n_tasks, "task")
        .groupBy("task", "pool", "cell")
        .applyInArrow(search_cell, _MATCH_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_key", "window").orderBy(
            F.desc("score"), "vec_id", "key"
        )
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search_cell(table: pa.Table, k: int) -> pa.Table:
    tags = table["tag"].combine_chunks().dictionary_encode().indices
    table = table.drop_columns("tag").append_column("tag", tags)
    is_anchor = pc.field("windows").is_valid()
    anchors = table.filter(is_anchor)
    candidates = table.filter(~is_anchor).sort_by(
        [("vec_id", "ascending"), ("key", "ascending")]
    )
    indices = scores = np.zeros((0, 0, k), np.int64)
    if len(candidates) and len(anchors):
        dim = max(pc.max(pc.list_value_length(table["vector"])).as_py(), 1)
        n_windows = pc.max(pc.list_value_length(anchors["windows"])).as_py() // 2
        # Pad with empty score ranges so that every anchor has the same number of windows.
        windows = _to_padded_matrix(
            anchors["windows"], np.tile([1, 0], n_windows)
        ).reshape(len(anchors), n_windows, 2)
        zeros = np.zeros(dim, np.int64)
        tags = candidates["tag"].to_numpy()
        excluded_tags = anchors["tag"].to_numpy()
        tree = RTree(_to_padded_matrix(candidates["vector"], zeros))
        indices, scores = np.empty((2, len(anchors), n_windows, k), np.int64)
        for start in range(0, len(anchors), _ANCHORS_PER_SEARCH):
            batch = slice(start, start + _ANCHORS_PER_SEARCH)
            queries = _to_padded_matrix(anchors["vector"][batch], zeros)
            indices[batch], scores[batch], _ = tree.search(
                queries, windows[batch], k, tags, excluded_tags[batch]
            )
    anchor_idx, window_idx, _ = match_idx = np.nonzero(indices != NO_MATCH)
    id_columns = {
        name: candidates[name].take(indices[match_idx]) for name in ("key", "vec_id")
    }
    return pa.table(
        {
            "anchor_key": anchors["key"].take(anchor_idx),
            "window": window_idx,
            **id_columns,
            "score": scores[match_idx],
        }
    )


def _to_padded_matrix(lists: pa.ChunkedArray, padding: np.ndarray) -> np.ndarray:
    """Stack the lists into a matrix, filling the end of each short row with the corresponding `padding` values."""
    matrix = np.tile(padding, (len(lists), 1))
    lengths = pc.list_value_length(lists).to_numpy()
    matrix.ravel()[concat_ranges(np.arange(len(lists)) * len(padding), lengths)] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix
