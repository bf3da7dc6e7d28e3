"""Quality filtering by heuristics and similarity to trusted text, using only Spark expressions.

The score is the mean log-likelihood ratio of a text's hashed unigrams and bigrams under two
multinomials: one fitted on trusted documents and one on the raw corpus (Xie et al., 2023). Text
similar to the trusted set scores about 0 or higher; low-quality text scores far lower.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from eralens.llm.corpus import select_texts
from eralens.llm.expressions import array_indices, let, total
from eralens.plans.joins import prepare_lookup

# Java's named classes are ASCII-only and need one lookup; explicit ranges are tested one by one.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = "[#*$%&|<>]"

# Tokens are case-sensitive and include punctuation runs: both help separate junk from prose.
_TOKEN_PATTERN = r"[\p{Alnum}\P{ASCII}]+|\p{Punct}+"

# Log ratios are fixed-point (millionths of a nat), so sums do not depend on summation order.
_UNITS_PER_NAT = 1_000_000

# Weight of the raw multinomial when smoothing the trusted one; gives the ratios a lower bound.
_RAW_FRACTION = 0.01

# Additive smoothing that pulls each bucket's ratio toward 1. Without it, any text outside the
# trusted set would be penalized for its rare words.
_PSEUDOCOUNT = 16

_REPEAT_WORDS = 8


@dataclass(frozen=True)
class QualityRules:
    """Minimum word count, maximum percentage of words in repeats, and minimum score in nats."""

    least_words: int = 20
    most_repeat_percent: int = 30
    least_score: float = -0.1


def fit_likelihood_ratios(
    docs: DataFrame, trusted: DataFrame, n_buckets: int = 1 << 15
) -> list[int]:
    """Fit each bucket's log ratio, in millionths of a nat, in one pass over the untruncated texts.

    ``trusted`` contains the ``doc_id`` of each trusted document; null and duplicate ids are
    ignored. Log ratios are near 0 with little trusted text, and all 0 with none.
    At most ``n_buckets`` pairs of counts are collected to the driver.
    """
    ids = (
        trusted.select(col("doc_id").cast("long"))
        .distinct()
        .withColumn("mark", lit(True))
    )
    counts = (
        _explode_ngram_buckets(
            select_texts(docs).join(prepare_lookup(ids), "doc_id", "left"), n_buckets
        )
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("mark").alias("target"))
        .collect()
    )
    total_raw = sum(row.raw for row in counts)
    total_target = sum(row.target for row in counts)
    ratios = [0] * n_buckets
    for bucket, raw_count, target_count in counts:
        ratio = (target_count + _PSEUDOCOUNT) / (
            total_target * raw_count / total_raw + _PSEUDOCOUNT
        )
        ratios[bucket] = round(
            _UNITS_PER_NAT * math.log(_RAW_FRACTION + (1 - _RAW_FRACTION) * ratio)
        )
    return ratios


def evaluate_quality(
    docs: DataFrame, ratios: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, a score and pass/fail flags on each full text, without a shuffle.

    Returns ``doc_id``; ``n_words`` (split on ASCII whitespace) and ``word_chars``; ``n_symbols``;
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one); ``n_repeat_words`` (words in
    repeated 8-grams); ``score``; ``base_failed`` (too short or too repetitive); and ``kept``,
    which also requires the minimum score. A value exactly at a threshold passes.

    A null or empty text has no words, scores 0 and fails. Null ids, duplicate rows and empty
    tables pass through.
    """
    text = col("text")
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    metrics = transform(
        array(words), lambda doc_words: _compute_metrics(text, doc_words, ratios)
    )
    failed = (col("n_words") < rules.least_words) | (
        100 * col("n_repeat_words") > rules.most_repeat_percent * col("n_words")
    )
    return (
        select_texts(docs)
        .select("doc_id", inline(metrics))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (col("score") >= rules.least_score))
    )


def _compute_metrics(text: Column, words: Column, ratios: list[int]) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(words),
    }
    return struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        _score_text(text, ratios).alias("score"),
    )


def _count_duplicates(items: Column) -> Column:
    """Count the items that duplicate an earlier one."""
    return size(items) - size(array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. The n-grams are only sorted if two hashes match."""

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start + 1, _REPEAT_WORDS)

    def hash_ngrams(word_hashes: Column) -> Column:
        def hash_ngram(last_hash: Column, start: Column) -> Column:
            return xxhash64(
                *(word_hashes[start + i] for i in range(_REPEAT_WORDS - 1)), last_hash
            )

        return transform(
            F.slice(word_hashes, _REPEAT_WORDS, size(word_hashes)), hash_ngram
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(ngrams, i - 1)["text"], get(ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(_REPEAT_WORDS)
        return total(
            transform(starts, lambda start, i: least(width, start - get(starts, i - 1)))
        )

    starts = array_indices(F.slice(words, _REPEAT_WORDS, size(words)))
    ngram_hashes = let(transform(words, lambda word: F.hash(word)), hash_ngrams)
    ngrams = transform(
        starts,
        lambda i: struct(concat_ws(" ", ngram_at(i)).alias("text"), i.alias("start")),
    )
    exact_count = let(
        let(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return when(let(ngram_hashes, _count_duplicates) > 0, exact_count).otherwise(0)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _explode_ngram_buckets(labeled_docs: DataFrame, n_buckets: int) -> DataFrame:
    """Return the buckets of :func:`_hash_ngrams_to_buckets` as rows of ``mark`` and ``bucket``.

    Avoids higher-order functions so that Spark can use codegen.
    """
    tokens = col("token")
    pairs = arrays_zip(tokens, F.slice(tokens, 2, size(tokens)).alias("next"))
    unigram_hash = F.hash("token")
    bigram_hash = when(col("next").isNotNull(), F.hash(unigram_hash, F.hash("next")))
    return (
        labeled_docs.select("mark", _tokenize(col("text")).alias("token"))
        .select("mark", inline(pairs))
        .select("mark", stack(lit(2), unigram_hash, bigram_hash).alias("gram"))
        .dropna(subset="gram")
        .select("mark", pmod("gram", lit(n_buckets)).alias("bucket"))
    )


def _hash_ngrams_to_buckets(text: Column, n_buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram."""

    def to_bucket(value: Column) -> Column:
        return pmod(value, lit(n_buckets))

    def assign_buckets(hashes: Column) -> Column:
        bigram_buckets = transform(
            F.slice(hashes, 2, size(hashes)),
            lambda second, i: to_bucket(F.hash(hashes[i], second)),
        )
        return concat(transform(hashes, to_bucket), bigram_buckets)

    return let(transform(_tokenize(text), lambda token: F.hash(token)), assign_buckets)


def _score_text(text: Column, ratios: list[int]) -> Column:
    # The optimizer folds this into one constant; a list would create one expression per bucket.
    lookup = split(lit(",".join(map(str, ratios))), ",").cast("array<long>")

    def mean_ratio(buckets: Column) -> Column:
        ratio_sum = aggregate(
            buckets, lit(0).cast("long"), lambda acc, bucket: acc + lookup[bucket]
        )
        return ratio_sum / greatest(size(buckets), lit(1)) / _UNITS_PER_NAT

    return let(_hash_ngrams_to_buckets(text, len(ratios)), mean_ratio)
