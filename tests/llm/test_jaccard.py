import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from eralens.llm.components import connected_components
from eralens.llm.divide_skip import InvertedIndex
from eralens.llm.jaccard import TILE_NODES, drop_near_duplicates, cluster_by_jaccard
from eralens.llm.queries import near_duplicate_classes
from eralens.plans.limits import MAX_BROADCAST_BYTES
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows,
    replace_random_words,
    make_random_words,
    create_input_df,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def shingles(text, size):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    size = min(size, len(words))
    return (
        {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        if words
        else set()
    )


def brute_force_components(rows, shingle_size=5, threshold_pct=80):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    components = [{node} for node in range(len(rows))]
    degrees = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update((left, right))
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    member_ids = [
        {rows[node][0] for node in members} - {None} for members in components
    ]
    return [
        (
            doc_id,
            len(shingle_sets[node]),
            min(member_ids[node], default=None),
            degrees[node],
        )
        for node, (doc_id, _) in enumerate(rows)
    ]


def make_edge_case_corpus():
    base_words = make_random_words(1, 120)
    chain_words = make_random_words(2, 400)
    long_doc_words = make_random_words(3, 60_000)
    texts = [replace_random_words(base_words, seed, seed % 5) for seed in range(60)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    texts += [
        long_doc_words,
        replace_random_words(long_doc_words, 0, 500),
        long_doc_words[:30_000] + make_random_words(4, 30_000),
    ]
    # 40 of 50 shingles is exactly the threshold, and 39 of 50 is just below it.
    texts += [
        make_random_words(5, 54),
        make_random_words(5, 44),
        make_random_words(6, 54),
        make_random_words(6, 43),
    ]
    # Template variants that are connected directly, only via the unfilled template, or not at all.
    texts += [
        make_random_words(7, 104) + make_random_words(100 + seed, 3)
        for seed in range(5)
    ]
    texts += [
        make_random_words(8, 104) + make_random_words(200 + seed, 20)
        for seed in range(5)
    ] + [make_random_words(8, 104)]
    texts += [
        make_random_words(9, 104) + make_random_words(300 + seed, 20)
        for seed in range(5)
    ]
    texts += [
        ["Two", "WORDS"],
        ["two\twords"],
        ["É"],
        ["é"],
        ["ha"] * 5,
        ["ha"] * 99,
        ["ha"] * 4,
    ]
    doc_ids = random.Random(0).sample(range(800), len(texts))
    rows = [(doc_id, " ".join(words)) for doc_id, words in zip(doc_ids, texts)]
    return (
        rows
        + EDGE_CASE_ROWS
        + [(None, " ".join(base_words)), (902, " ".join(chain_words[4:104]))]
    )


@pytest.mark.parametrize(
    "limits", [{}, {TILE_NODES.setting: "7", MAX_BROADCAST_BYTES.setting: "0"}]
)
def test_clusters_and_link_counts_match_brute_force(spark, settings, limits):
    rows = make_edge_case_corpus()
    with settings(limits):
        assert_rows(
            cluster_by_jaccard(create_input_df(spark, rows)).select(*COLUMNS),
            brute_force_components(rows),
        )


def test_custom_shingle_size_and_threshold_on_small_vocabulary(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randint(1, 14))))
        for doc_id in range(150)
    ]
    result_df = cluster_by_jaccard(
        create_input_df(spark, rows), shingle_words=2, percent=55
    )
    assert_rows(result_df.select(*COLUMNS), brute_force_components(rows, 2, 55))


def test_sample_documents(spark, sample_tables, sample_rows):
    assert_rows(
        near_duplicate_classes(spark, sample_tables),
        brute_force_components(sample_rows),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    words = make_random_words(1, 100)
    text = " ".join(words)
    near_duplicate = " ".join(replace_random_words(words, 0, 1))
    rows = [
        (4, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (None, text),
        (3, "other"),
        (7, None),
        (8, None),
    ]
    docs_df = create_input_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, near_duplicate), (3, "other"), (7, None), (8, None)],
    )


def test_empty_table(spark):
    assert cluster_by_jaccard(create_input_df(spark, [])).count() == 0


@given(
    st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=25),
    st.data(),
)
def test_search_returns_exactly_the_sets_meeting_min_overlap(sets, data):
    query_id = data.draw(st.integers(0, len(sets) - 1))
    min_overlap = data.draw(st.integers(1, len(sets[query_id])))
    candidate_mask = data.draw(st.lists(st.booleans(), max_size=len(sets)))
    index = InvertedIndex([np.array(list(values)) for values in sets])
    match_ids, match_overlaps = index.search(
        query_id, min_overlap, np.array(candidate_mask, bool)
    )
    overlaps = [
        (i, len(sets[i] & sets[query_id]))
        for i, is_candidate in enumerate(candidate_mask)
        if is_candidate
    ]
    assert list(zip(match_ids, match_overlaps)) == [
        pair for pair in overlaps if pair[1] >= min_overlap
    ]


def test_connected_components_on_long_chains(spark):
    edges = [(node, node + 1) for node in range(299) if node != 149]
    labels = dict(
        connected_components(spark.createDataFrame(edges, ["node", "other"])).collect()
    )
    assert [labels[node] for node in range(300)] == [labels[0]] * 150 + [
        labels[299]
    ] * 150
    assert labels[0] < 150 <= labels[299]
