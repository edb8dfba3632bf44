"""Measure vocabulary divergence between the sources of a corpus and find each source's overrepresented terms.

Within a language, each source assigns each term a smoothed probability p, in parts per billion. The divergence of two
sources is the sum of (p - q)^2 // (p + q) over all terms. Term counts are sparse, so the sum is decomposed into:

- a baseline that assumes every term is absent from both sources;
- for each distinct count in one source, the contribution of its terms assuming they are absent from the other;
- a correction for terms present in both.

Only the corrections need both sources' counts for the same term. Each term becomes one row of nonzero counts sorted
by source. The rows are loaded into a `PatternTree`, so each (ancestor, node) pair is evaluated once for all terms
under that node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.llm.batches import (
    lengths_to_offsets,
    flatten_text_bytes,
    iter_text_chunks,
)
from fluewatch.llm.pattern_tree import PatternTree
from fluewatch.llm.scratch import Scratch, stored
from fluewatch.llm.shipping import ship_code
from fluewatch.llm.words import (
    build_translation_table,
    is_first_occurrence,
    factorize_pairs,
    split_words,
)
from fluewatch.plans.joins import lookup_join

_TERM_BYTES = build_translation_table(rb"[A-Za-z\x80-\xff]")
_WHOLE, _SMOOTHING = 1_000_000_000, 2
_GROUP_KEYS = ["lang", "source"]


def audit_sources(
    docs: DataFrame, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """For each language and source, rank the other sources by divergence and list its most overrepresented terms.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the V
    terms found in at least `min_documents` of its rows. For a source or language with N occurrences of those terms,
    a term with count n has the scaled probability 1 + 10^9 (n + 2) // (N + 2 V). All arithmetic is exact.

    Returns lang, source, part, item, value and rank, ranked by descending value and then by item. For part `pair`,
    the items are all other sources in the language, so the output is quadratic in the number of sources. For part
    `term`, they are the top `top_terms` terms that occur in the source and are more probable there than in the language.

    A null text, lang or source is treated as an empty string, and rows are not deduplicated. A source with no terms
    gets a uniform distribution. If a language's vocabulary is empty, its divergences are 0. Other columns are ignored.
    """
    ship_code(docs.sparkSession)
    texts = docs.select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in _GROUP_KEYS), "text"
    )
    with Scratch(docs.sparkSession) as scratch:
        counts = scratch.store(_count_retained_terms(texts, min_documents))
        source_stats = scratch.store(_groups(texts, counts))
        term_probs = lookup_join(counts, source_stats, _GROUP_KEYS).withColumn(
            "share", _smoothed_probability("n", "n_group")
        )
        terms = term_probs.withColumn(
            "usual", _smoothed_probability("n_in_lang", "n_lang")
        ).filter("share > usual")
        terms = terms.select(
            *_GROUP_KEYS,
            F.col("term").alias("item"),
            _divergence_term("share", "usual").alias("value"),
        )
        overrepresented = _rank_items(terms, "term").filter(F.col("rank") <= top_terms)
        return stored(
            _rank_items(
                _compute_pairwise_divergences(term_probs, source_stats), "pair"
            ).union(overrepresented)
        )


def _count_retained_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Count terms that meet the minimum document frequency, per source (`n`) and per language (`n_in_lang`)."""
    partial_counts = texts.mapInArrow(
        _count_terms, "lang string, source string, term string, n long, n_docs long"
    )
    counts = partial_counts.groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")
    )
    term_window = Window.partitionBy("lang", "term")
    totals = counts.withColumns(
        {
            "n_in_lang": F.sum("n").over(term_window),
            "n_docs": F.sum("n_docs").over(term_window),
        }
    )
    return totals.filter(F.col("n_docs") >= min_documents).drop("n_docs")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches):
        words = split_words(*flatten_text_bytes(batch["text"]), _TERM_BYTES)
        text_idx, group_ids = words.owners(), factorize_pairs(
            *(_dictionary_encode(batch[name]) for name in _GROUP_KEYS)
        )
        doc_term_ids = factorize_pairs(text_idx, words.codes)
        first_in_doc = np.flatnonzero(is_first_occurrence(doc_term_ids))
        group_term_ids = factorize_pairs(
            group_ids[text_idx[first_in_doc]], words.codes[first_in_doc]
        )
        first_in_group = first_in_doc[is_first_occurrence(group_term_ids)]
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(text_idx[first_in_group])
                    for name in _GROUP_KEYS
                },
                "term": words.distinct.take(words.codes[first_in_group]).view(
                    pa.string()
                ),
                "n": np.bincount(group_term_ids[doc_term_ids]),
                "n_docs": np.bincount(group_term_ids),
            }
        )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _groups(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute per-source and per-language totals, and each source's smoothed probability for an unseen term."""
    lang_stats = counts.groupBy("lang").agg(
        F.count_distinct("term").alias("n_terms"), F.sum("n").alias("n_lang")
    )
    occurrences = counts.select(*_GROUP_KEYS, "n").union(
        texts.select(*_GROUP_KEYS, F.lit(0))
    )
    source_stats = (
        occurrences.groupBy(*_GROUP_KEYS)
        .agg(F.sum("n").alias("n_group"))
        .join(lang_stats, "lang", "left")
        .fillna(0)
    )
    return source_stats.withColumn(
        "if_absent",
        F.when(F.col("n_terms") > 0, _smoothed_probability("0", "n_group")).otherwise(
            1
        ),
    )


def _smoothed_probability(count: str, total: str) -> Column:
    # Cast to decimal because a frequent term's count multiplied by a billion would overflow a long.
    return F.expr(
        f"1 + CAST({count} + {_SMOOTHING} AS DECIMAL(20)) * {_WHOLE} div ({total} + {_SMOOTHING} * n_terms)"
    )


def _divergence_term(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _compute_pairwise_divergences(
    term_probs: DataFrame, source_stats: DataFrame
) -> DataFrame:
    """Sum the three divergence components per (low, high) source pair, then emit each pair in both directions."""
    buckets = term_probs.groupBy(*_GROUP_KEYS, "share", "if_absent").agg(
        F.count("*").alias("n_terms")
    )
    buckets = buckets.unionByName(
        source_stats.select(*_GROUP_KEYS, "if_absent", "n_terms"),
        allowMissingColumns=True,
    )
    other_sources = source_stats.select(
        "lang", F.col("source").alias("other"), F.col("if_absent").alias("other_absent")
    )
    # The join input is small but fans out heavily, so repartition explicitly to prevent partition coalescing.
    n_partitions = int(term_probs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = lookup_join(
        buckets.repartition(n_partitions, *_GROUP_KEYS, "share"),
        other_sources,
        ["lang"],
    ).filter("source != other")
    baseline = _divergence_term("if_absent", "other_absent")
    per_term = F.coalesce(
        _divergence_term("share", "other_absent") - baseline,
        F.when(F.col("source") < F.col("other"), baseline),
    )
    uncorrected = joined.select(
        "lang",
        F.least("source", "other"),
        F.greatest("source", "other"),
        F.col("n_terms") * per_term,
    )

    path = F.sort_array(F.collect_list(F.struct("source", "share", "if_absent"))).alias(
        "path"
    )
    path_counts = (
        term_probs.groupBy("lang", "term")
        .agg(path)
        .groupBy("lang", "path")
        .count()
        .sortWithinPartitions("lang", "path")
    )
    corrections = path_counts.mapInArrow(
        _compute_corrections, "lang string, low string, high string, value long"
    )
    pairs = (
        corrections.union(uncorrected)
        .groupBy("lang", "low", "high")
        .agg(F.sum("value").alias("value"))
    )
    return pairs.select(
        "lang",
        F.stack(F.lit(2), "low", "high", "high", "low").alias("source", "item"),
        "value",
    )


def _compute_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute shared-term corrections. Input is sorted, so per-batch trees share nearly as many prefixes as one global tree."""

    def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    for batch in batches:
        sources, probs, unseen_probs = batch["path"].flatten().flatten()
        langs = batch["lang"].take(batch["path"].value_parent_indices())
        group_ids = factorize_pairs(
            _dictionary_encode(langs), _dictionary_encode(sources)
        )
        item_ids = factorize_pairs(group_ids, probs.to_numpy())
        item_first_idx = np.flatnonzero(is_first_occurrence(item_ids))
        group_first_idx = np.flatnonzero(is_first_occurrence(group_ids))
        item_groups, p, p0 = (
            group_ids[item_first_idx],
            probs.to_numpy()[item_first_idx],
            unseen_probs.to_numpy()[item_first_idx],
        )
        tree = PatternTree.of_rows(
            item_ids,
            lengths_to_offsets(batch["path"].value_lengths()),
            batch["count"].to_numpy(),
        )
        for a, b, n_terms in tree.pairs():
            value = n_terms * (
                divergence(p[a], p[b])
                - divergence(p[a], p0[b])
                - divergence(p0[a], p[b])
                + divergence(p0[a], p0[b])
            )
            corrections = pa.table(
                {
                    "low": group_first_idx[item_groups[a]],
                    "high": group_first_idx[item_groups[b]],
                    "value": value,
                }
            )
            for sums in (
                corrections.group_by(["low", "high"], use_threads=False)
                .aggregate([("value", "sum")])
                .to_batches()
            ):
                key_columns = (
                    langs.take(sums["low"]),
                    sources.take(sums["low"]),
                    sources.take(sums["high"]),
                )
                yield pa.record_batch(
                    [*key_columns, sums["value_sum"]], ["lang", "low", "high", "value"]
                )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
