import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from eralens.llm import quality
from eralens.llm.corpus import read_corpus_table
from eralens.llm.quality import QualityRules, fit_likelihood_ratios, evaluate_quality
from eralens.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows,
    make_random_words,
    create_input_df,
)
from tests.support import physical_plan


def compute_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)}
    )
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        failed,
    )


def ids(spark, values):
    return create_input_df(spark, [(value,) for value in values], "doc_id long")


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "\n", "\r\n", "#<", "😀\x0b", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(1500)]
    threshold_doc = (
        make_random_words(1, 9) + make_random_words(2, 42) + make_random_words(1, 9)
    )
    long_doc = make_random_words(3, 100_000) + make_random_words(3, 10)
    texts += map(
        " ".join,
        [threshold_doc, threshold_doc[:20], threshold_doc[:19], long_doc, ["a"] * 9999],
    )
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs_df = create_input_df(spark, rows)
    result_df = evaluate_quality(
        docs_df, fit_likelihood_ratios(docs_df, ids(spark, []))
    )
    expected = [compute_quality_metrics(*row) for row in rows]
    assert_rows(result_df, [(*row[:-1], 0.0, row[-1], not row[-1]) for row in expected])


def test_scores_match_log_ratios_of_unhashed_counts(spark):
    rng = random.Random(1)
    clean_vocab = ["the", "cat", "sat", "down", "."]
    spam_vocab = ["BUY", "NOW", "!!", "the"]
    rows = [
        (n, " ".join(rng.choices(spam_vocab if n % 4 == 0 else clean_vocab, k=80)))
        for n in range(80)
    ]
    trusted_ids = [n for n in range(40) if n % 4]
    ngrams = {n: [*text.split(), *pairwise(text.split())] for n, text in rows}
    raw_counts, target_counts = (
        Counter(ngram for n in doc_ids for ngram in ngrams[n])
        for doc_ids in (ngrams, trusted_ids)
    )

    def log_ratio(ngram):
        expected = raw_counts[ngram] * target_counts.total() / raw_counts.total()
        return math.log(0.01 + 0.99 * (target_counts[ngram] + 16) / (expected + 16))

    docs_df = create_input_df(spark, rows)
    ratios = fit_likelihood_ratios(
        docs_df, ids(spark, [*trusted_ids, *trusted_ids, None])
    )
    assert ratios == fit_likelihood_ratios(
        docs_df.repartition(5), ids(spark, trusted_ids)
    )
    for row in evaluate_quality(
        docs_df, ratios, QualityRules(most_repeat_percent=100)
    ).collect():
        scores = [log_ratio(ngram) for ngram in ngrams[row.doc_id]]
        assert row.score == pytest.approx(np.mean(scores), abs=1e-5)
        assert row.kept == (row.doc_id % 4 > 0)


def test_fitting_uses_codegen_and_same_ngrams_as_scoring(spark):
    docs_df = create_input_df(spark, [*enumerate(["", "one", "one two", "a, b!? é a"])])
    docs_df = docs_df.withColumn("mark", col("doc_id"))
    fitting_buckets_df = quality._explode_ngram_buckets(docs_df, 97)
    scoring_buckets_df = docs_df.select(
        "mark", explode(quality._hash_ngrams_to_buckets(col("text"), 97))
    )
    assert "lambdafunction" not in physical_plan(fitting_buckets_df)
    assert sorted(fitting_buckets_df.collect()) == sorted(scoring_buckets_df.collect())


def test_only_ascii_characters_delimit_words_and_tokens(spark):
    text = "a".join(map(chr, [*range(0x3100), 0xFEFF, 0x1F600]))
    words = regexp_extract_all("text", lit(quality._WORD_PATTERN), 0)
    actual = (
        create_input_df(spark, [(1, text)])
        .select(words, quality._tokenize(col("text")))
        .first()
    )
    assert actual[0] == re.findall(r"[^\x20\x09-\x0D]+", text)
    assert actual[1] == re.findall(r"[^\x00-/:-@\[-`{-\x7F]+|[!-/:-@\[-`{-~]+", text)


def test_held_out_accuracy(spark, sample_tables):
    docs_df = read_corpus_table(spark, sample_tables)
    labels_df = read_corpus_table(spark, sample_tables, "labels")
    ratios = fit_likelihood_ratios(
        docs_df, labels_df.filter("quality = 1 and doc_id % 3 > 0")
    )
    held_out_df = evaluate_quality(docs_df, ratios).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    rows = held_out_df.filter("not base_failed").collect()
    assert np.mean([row.kept for row in rows if row.quality == 1]) >= 0.97
    assert np.mean([row.kept for row in rows if row.quality == 0]) <= 0.3


def test_sample_documents(spark, sample_tables, sample_rows):
    result_df = quality_verdicts(spark, sample_tables).drop("kept", "score")
    assert_rows(result_df, [compute_quality_metrics(*row) for row in sample_rows])


def test_empty_table(spark):
    docs_df = create_input_df(spark, [])
    assert (
        evaluate_quality(
            docs_df, fit_likelihood_ratios(docs_df, ids(spark, [1]))
        ).count()
        == 0
    )
