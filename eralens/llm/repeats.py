"""Exact substring deduplication across documents, using suffix arrays.

The corpus is split into passages and partitioned so that equal substrings land in the same group.
Passages are deduplicated first, so a text with millions of copies is sorted only once. A suffix
array over each group's distinct passages then makes equal substrings adjacent for byte comparison.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from eralens.llm.batches import (
    to_list_array,
    chunk_by_size,
    concat_ranges,
    find_run_starts,
)
from eralens.llm.corpus import select_keyed_texts
from eralens.llm.expressions import merge_spans, replace_spans
from eralens.llm.passages import find_candidate_passages, compute_block_count
from eralens.llm.suffix_array import find_duplicate_spans
from eralens.plans.joins import prepare_lookup
from eralens.plans.workspace import written

_SPANS_TYPE = "array<struct<start:int,end:int>>"

# Small groups are batched into one suffix array of about this size.
_SORTED_BYTES = 16 << 10


def remove_repeats(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs under a smaller ``doc_id``.

    Substrings are matched against the original input, in texts of any size, and never cross
    documents. Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (maximal spans of
    UTF-8 bytes, end exclusive) and ``kept``, which is binary because a span can split a character.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. Rows with a null id are left intact and never matched against.
    An empty table returns no rows.
    """
    if min_length < 8:
        raise ValueError("length must be at least 8 bytes")
    rows = select_keyed_texts(docs)
    rows_with_id = rows.filter(col("doc_id").isNotNull())
    n_blocks = compute_block_count(rows_with_id)
    passages = written(
        find_candidate_passages(rows_with_id, min_length, n_blocks).withColumn(
            "content", unhex(md5("passage"))
        )
    )
    first_seen = written(_find_first_occurrences(passages, min_length, n_blocks))
    removed = coalesce("removed", array().cast(_SPANS_TYPE))
    return rows.join(
        prepare_lookup(_find_spans_to_remove(passages, first_seen)), "row_key", "left"
    ).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        replace_spans(col("text"), removed, lambda span: lit("")).alias("kept"),
    )


def _find_first_occurrences(
    passages: DataFrame, min_length: int, n_shards: int
) -> DataFrame:
    """Return each distinct passage's first document and the spans to remove even from that copy."""

    def process_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("anchor")
        return (
            shard.select(["content", "first_doc"])
            .append_column("size", pc.binary_length(shard["passage"]))
            .append_column("seen", _find_shard_duplicate_spans(shard, min_length))
        )

    return (
        passages.groupBy("anchor", "content", "passage")
        .agg(F.min("doc_id").alias("first_doc"))
        .withColumn("shard", pmod(xxhash64("anchor"), lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(
            process_shard,
            f"content binary, first_doc long, size int, seen {_SPANS_TYPE}",
        )
    )


def _find_shard_duplicate_spans(shard: pa.Table, min_length: int) -> pa.ListArray:
    """Find duplicate spans by suffix-sorting each anchor group, skipping single-document groups."""
    texts = shard["passage"].to_pylist()
    doc_ids = shard["first_doc"].to_numpy()
    group_starts = find_run_starts(shard["anchor"].to_numpy())
    counts = np.diff(group_starts, append=len(texts))
    group_bytes = np.add.reduceat([len(text) for text in texts], group_starts)
    is_multi_doc = np.minimum.reduceat(doc_ids, group_starts) < np.maximum.reduceat(
        doc_ids, group_starts
    )
    group_starts = group_starts[is_multi_doc]
    counts = counts[is_multi_doc]
    span_batches = [np.empty((3, 0), np.int64)]
    for start, stop in chunk_by_size(group_bytes[is_multi_doc], _SORTED_BYTES):
        rows = concat_ranges(group_starts[start:stop], counts[start:stop])
        passage_ids, *span = find_duplicate_spans(
            [texts[row] for row in rows], doc_ids[rows], min_length
        )
        span_batches.append(np.array([rows[passage_ids], *span]))
    rows, starts, ends = np.concatenate(span_batches, axis=1).astype(np.int32)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(spans, np.bincount(rows, minlength=len(texts)))


def _find_spans_to_remove(passages: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Return merged spans for each affected row. Later copies of a passage are removed in full."""

    def make_span(start: Column, end: Column) -> Column:
        return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    full_span = array(make_span(lit(0), col("size")))
    duplicate_spans = when(col("doc_id") > col("first_doc"), full_span).otherwise(
        col("seen")
    )
    absolute_span = make_span(
        col("start") + col("lost.start"), col("start") + col("lost.end")
    )
    return (
        passages.join(first_seen, "content")
        .select("row_key", "start", explode(duplicate_spans).alias("lost"))
        .groupBy("row_key")
        .agg(collect_set(absolute_span).alias("spans"))
        .select("row_key", merge_spans(col("spans")).alias("removed"))
    )
