"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

The journal gets a row with n_docs = +1 for each inserted document, and the same row negated when the
document is deleted or updated. Each batch adds its deltas to the totals, so it tokenizes only its own
documents. The journal, totals and batch id are updated in a single commit. The journal's directories
are merged as they accumulate, so their count grows logarithmically with the number of batches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluewatch.llm.batches import iter_text_chunks
from fluewatch.llm.scratch import Scratch
from fluewatch.llm.tokenizer import Vocabulary
from fluewatch.plans.joins import lookup_join
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table

_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_DOCUMENT_KEY_COLUMNS = ["doc_id", "fingerprint", *_GROUP_COLUMNS]
_MEASURE_COLUMNS = ["n_docs", "n_bytes", "n_tokens"]
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_bytes bigint, n_tokens bigint"

TOTALS_TABLE = Table("totals", _TOTALS_SCHEMA)
JOURNAL_TABLE = Table(
    "journal",
    f"doc_id bigint, fingerprint bigint, {_TOTALS_SCHEMA}",
    sorted_by=("tokenizer", "doc_id"),
    clustered=True,
)
_NUM_ID_RANGES = 16


class TokenLedger:
    """Maintains token totals for one tokenizer version. Several versions can share a directory.

    Batch ids increase monotonically per tokenizer, as in `foreachBatch`. A batch whose id is not
    greater than the last committed one is treated as a replay and skipped.

    Every row counts as a document; a row without text has 0 tokens. Rows that share a doc_id are replaced
    and deleted together, and null is treated as a regular id. A null source or language forms its own group.
    """

    def __init__(self, spark: SparkSession, directory: str, vocabulary: Vocabulary):
        self._store = TableStore(spark, directory)
        self._vocabulary = vocabulary

    @property
    def last_batch(self) -> int:
        return self._store.progress.get(self._vocabulary.version, -1)

    def totals(self) -> DataFrame:
        """Return n_docs, n_bytes and n_tokens for each source, lang and tokenizer that has documents."""
        return self._store.read(TOTALS_TABLE)

    def apply(
        self,
        batch_id: int,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Commit upserted documents and deleted doc_ids; an id in both is upserted. Return False for a replay."""
        if batch_id <= self.last_batch:
            return False
        changed_ids = self._store.read(JOURNAL_TABLE, []).select("doc_id")
        for changes in (upserts, deletes):
            changed_ids = (
                changed_ids
                if changes is None
                else changed_ids.union(changes.select("doc_id"))
            )
        deltas = _negate_deltas(
            _sum_deltas(
                _filter_by_doc_ids(self._journal_around(changed_ids), changed_ids),
                _DOCUMENT_KEY_COLUMNS,
            )
        )
        if upserts is not None:
            deltas = deltas.unionByName(_add_token_counts(upserts, self._vocabulary))
        with Scratch(self._store.spark) as scratch:
            deltas = scratch.store(deltas)
            totals = _sum_deltas(
                self.totals().unionByName(deltas.select(*TOTALS_TABLE.columns)),
                _GROUP_COLUMNS,
            )
            progress = {self._vocabulary.version: batch_id}
            self._store.commit(
                JOURNAL_TABLE.append(deltas),
                TOTALS_TABLE.overwrite(totals),
                progress=progress,
            )
        self._store.merge_appends()
        return True

    def apply_snapshot(self, batch_id: int, docs: DataFrame) -> bool:
        """Diff the snapshot `docs` against the journal and commit the changes. Unchanged documents are only hashed."""
        if self.last_batch < 0 or batch_id <= self.last_batch:
            return self.apply(batch_id, upserts=docs)
        snapshot = _fingerprint_documents(docs).select(
            "doc_id", "fingerprint", "n_docs"
        )
        retractions = _negate_deltas(self._journal()).select(*snapshot.columns)
        with Scratch(self._store.spark) as scratch:
            changed_ids = scratch.store(
                _sum_deltas(
                    snapshot.union(retractions), ["doc_id", "fingerprint"]
                ).select("doc_id")
            )
            upserts = _filter_by_doc_ids(
                docs.select("doc_id", "text", "source", "lang"), changed_ids
            )
            return self.apply(batch_id, upserts, deletes=changed_ids)

    def compact(self) -> None:
        """Rewrite the journal without the rows that cancel out."""
        self._store.commit(
            JOURNAL_TABLE.overwrite(
                _sum_deltas(self._store.read(JOURNAL_TABLE), _DOCUMENT_KEY_COLUMNS)
            )
        )

    def _journal(self) -> DataFrame:
        return self._store.read(JOURNAL_TABLE).filter(
            F.col("tokenizer") == self._vocabulary.version
        )

    def _journal_around(self, doc_ids: DataFrame) -> DataFrame:
        """Filter the journal to a few id ranges that cover `doc_ids`, plus null ids.

        Journal files are clustered by id, so the range predicates enable data skipping.
        """
        predicate = F.isnull("doc_id")
        if self.last_batch >= 0:
            ranges = (
                doc_ids.select(F.col("doc_id").cast("long"))
                .dropna()
                .repartitionByRange(_NUM_ID_RANGES, "doc_id")
            )
            for _, low, high in (
                ranges.groupBy(F.spark_partition_id())
                .agg(F.min("doc_id"), F.max("doc_id"))
                .collect()
            ):
                predicate |= F.col("doc_id").between(low, high)
        return self._journal().filter(predicate)


def _fingerprint_documents(docs: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    hash_inputs = [
        expr
        for name in ("source", "lang", "text")
        for expr in (F.isnull(name), F.col(name))
    ]
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(*hash_inputs).alias("fingerprint"),
        "source",
        "lang",
        F.lit(1).cast("long").alias("n_docs"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text",
    )


def _add_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    fingerprinted = _fingerprint_documents(docs)
    schema = (
        fingerprinted.drop("text").withColumn("n_tokens", F.lit(0).cast("long")).schema
    )
    token_counts = fingerprinted.mapInArrow(
        partial(_count_tokens, vocabulary=vocabulary), schema
    )
    return token_counts.withColumn("tokenizer", F.lit(vocabulary.version))


def _count_tokens(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches):
        _, offsets = vocabulary.encode(batch["text"])
        yield batch.drop_columns("text").append_column(
            "n_tokens", pa.array(np.diff(offsets))
        )


def _sum_deltas(deltas: DataFrame, keys: list[str]) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in _MEASURE_COLUMNS if name in deltas.columns
    )
    return deltas.groupBy(*keys).agg(*sums).filter(F.col("n_docs") != 0)


def _negate_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.withColumns({name: -F.col(name) for name in _MEASURE_COLUMNS})


def _filter_by_doc_ids(df: DataFrame, doc_ids: DataFrame) -> DataFrame:
    join_keys = {
        "id_is_null": F.isnull("doc_id"),
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
    }
    distinct_ids = doc_ids.withColumns(join_keys).select(*join_keys).distinct()
    return lookup_join(
        df.withColumns(join_keys), distinct_ids, list(join_keys), "left_semi"
    ).drop(*join_keys)
