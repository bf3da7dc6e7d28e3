import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from eralens.llm.decontamination import (
    BENCHMARK_WORDS,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from eralens.llm.queries import benchmark_contamination
from eralens.llm.simhash import WINDOW_SIZES, BitCounts, HammingIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows,
    replace_random_words,
    make_random_words,
    create_input_df,
)

ITEMS_SCHEMA = "item_id long, text string"


def pad_with_random_words(words, seed, count=40):
    return " ".join(
        make_random_words(f"before {seed}", count)
        + words
        + make_random_words(f"after {seed}", count)
    )


def max_window_similarity(text, item_words):
    def count_shingles(words):
        return Counter(zip(*(words[shift:] for shift in range(5))))

    words = text.split()
    item_shingles = count_shingles(item_words)
    windows = (
        count_shingles(words[start : start + len(item_words)])
        for start in range(len(words))
    )
    return (
        max((window & item_shingles).total() for window in windows)
        / item_shingles.total()
    )


@pytest.mark.parametrize("limits", [{}, {BENCHMARK_WORDS.setting: "2000"}])
def test_finds_items_of_all_sizes_at_correct_offsets(spark, settings, limits):
    items = {
        size: make_random_words(size, size) for size in (*range(5, 70), 256, 257, 1500)
    }
    rows = [
        (size, pad_with_random_words(words, size, size % 3 * 20))
        for size, words in items.items()
    ]
    rows.append(
        (
            0,
            " ".join(
                make_random_words("long", 16_370)
                + items[40]
                + make_random_words("rest", 50_000)
                + items[9]
            ),
        )
    )
    expected = [
        (doc_id, size, *match.span(), 1.0)
        for doc_id, text in rows
        for size, words in items.items()
        for match in re.finditer(" ".join(words), text)
    ]
    benchmark_df = create_input_df(
        spark, [(size, " ".join(words)) for size, words in items.items()], ITEMS_SCHEMA
    )
    with settings(limits):
        assert_rows(
            find_benchmark_matches(create_input_df(spark, rows), benchmark_df).drop(
                "row_key"
            ),
            expected,
        )


def test_edited_item_similarity_matches_brute_force(spark):
    items = [make_random_words(i, 30 + i % 60) for i in range(200)]
    edited_items = [
        (
            replace_random_words(item, i, 1),
            replace_random_words(item, i, 2),
            item[:-4],
            item[:9] + item[10:],
            item[:20],
        )[i % 5]
        for i, item in enumerate(items)
    ]
    rows = [
        (i, pad_with_random_words(words, i)) for i, words in enumerate(edited_items)
    ]
    benchmark_df = create_input_df(
        spark, [(i, " ".join(item)) for i, item in enumerate(items)], ITEMS_SCHEMA
    )
    matches = find_benchmark_matches(
        create_input_df(spark, rows), benchmark_df
    ).collect()
    expected_similarities = [max_window_similarity(text, items[i]) for i, text in rows]
    assert all(row.doc_id == row.item_id and row.similarity >= 0.8 for row in matches)
    assert [row.similarity for row in matches] == pytest.approx(
        [expected_similarities[row.doc_id] for row in matches]
    )
    assert len(matches) == sum(
        similarity >= 0.8 for similarity in expected_similarities
    )


def test_finds_items_missing_contiguous_20_percent_of_shingles(spark):
    def perturb_item(i, item):
        max_missing = (len(item) - 4) // 5
        start = 5 + i % (len(item) // 2)
        head = item[:start]
        tail = item[start + max_missing - 4 :]
        rewritten = head + make_random_words(f"new {i}", max_missing - 4) + tail
        return (item[max_missing:], item[:-max_missing], head + tail, rewritten)[i % 4]

    items = [make_random_words(f"item {i}", 30 + i % 91) for i in range(600)]
    rows = [
        (i, pad_with_random_words(perturb_item(i, item), i))
        for i, item in enumerate(items)
    ]
    benchmark_df = create_input_df(
        spark, [(i, " ".join(item)) for i, item in enumerate(items)], ITEMS_SCHEMA
    )
    matches_df = find_benchmark_matches(
        create_input_df(spark, rows), benchmark_df
    ).select("doc_id", "item_id")
    assert_rows(matches_df, [(i, i) for i in range(len(items))])


def test_edge_case_rows_and_items(spark):
    item = make_random_words(1, 20)
    instruction = make_random_words(2, 60)
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, None),
        (3, "?"),
        (None, "Yes, indeed."),
    ]
    items += [
        (10 + i, " ".join(instruction + make_random_words(10 + i, 10)))
        for i in range(20)
    ]
    contaminated_rows = [
        (1, "!!\n".join(item).upper()),
        (None, "yes indeed"),
        (902, pad_with_random_words(item, 1)),
    ] * 2
    clean_rows = [(2, "well, yes indeed"), (3, " ".join(instruction)), *EDGE_CASE_ROWS]
    clean_rows += [(4, " ".join(item[:10])), (5, " ".join(item[10:]))]
    docs_df = create_input_df(spark, contaminated_rows + clean_rows)
    benchmark_df = create_input_df(spark, items, ITEMS_SCHEMA)
    expected = [
        (doc_id, (doc_id, text) in contaminated_rows)
        for doc_id, text in contaminated_rows + clean_rows
    ]
    assert_rows(flag_contaminated(docs_df, benchmark_df).drop("matches"), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    assert flag_contaminated(
        create_input_df(spark, []),
        create_input_df(spark, [(1, "a b c d e")], ITEMS_SCHEMA),
    ).isEmpty()
    flags_df = flag_contaminated(
        create_input_df(spark, [(1, "a b c d e")]),
        create_input_df(spark, [], ITEMS_SCHEMA),
    )
    assert_rows(flags_df, [(1, False, [])])


def test_sample_documents(spark, sample_tables, sample_rows):
    items = pq.read_table(f"{sample_tables}/benchmark.parquet")["text"].to_pylist()
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in sample_rows
    ]
    flags_df = benchmark_contamination(spark, sample_tables)
    assert_rows(flags_df.select("doc_id", "contaminated"), expected)


@pytest.mark.parametrize("size", WINDOW_SIZES)
def test_simhash_fingerprint_is_bitwise_majority(size):
    features = np.random.default_rng(size).integers(0, 2**64, 2000, np.uint64)
    features[500:900] = 2**64 - 1
    bit_positions = np.arange(64, dtype=np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(
        features[:, None] >> bit_positions & 1, size, 0
    )
    expected = (
        (2 * windows.sum(axis=2) > size).astype(np.uint64) << bit_positions
    ).sum(axis=1)
    assert (BitCounts(features).fingerprints(size) == expected).all()


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 12])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    bits = np.random.default_rng(radius).random((2, 500, 64)) < (radius + 1) / 100
    indexed, probes = np.packbits(bits).view(np.uint64).reshape(2, -1)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).search(probes))) == set(
        zip(*expected)
    )
