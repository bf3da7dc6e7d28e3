import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from eralens.llm.passages import BLOCK_BYTES
from eralens.llm.queries import repeat_removals
from eralens.llm.repeats import remove_repeats
from eralens.llm.suffix_array import build_suffix_array
from eralens.plans.limits import MAX_BROADCAST_BYTES
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows,
    replace_random_words,
    make_random_words,
    create_input_df,
)


def reference_substring_dedup(rows, length=50):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                duplicate_mask[start : start + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def make_edge_case_corpus():
    def make_text(seed, count):
        return " ".join(make_random_words(seed, count))

    shared_line = make_text(1, 14)
    long_text = make_text(2, 50_000)
    digits = "".join(map(str, range(100, 140)))
    texts = [
        f"{make_text(100 + seed, 6)} {shared_line} {make_text(1000 + seed, 6)}"
        for seed in range(400)
    ]
    texts += [
        " ".join(replace_random_words(make_random_words(3, 200), seed, seed % 6))
        for seed in range(30)
    ]
    texts += [
        long_text,
        long_text[100_000:150_000],
        long_text[-60:],
        "start " + long_text[120_000:],
    ]
    texts += [
        digits[:50],
        digits[:50],
        digits[:49],
        digits[60:109],
        f"x{digits[60:109]}y",
    ]
    texts += [
        "a" * 3000,
        "a" * 50,
        "a" * 49,
        "ab" * 700,
        "ba" * 40,
        make_text(4, 30) * 3,
    ]
    # The shared bytes end mid-character, and a substring spanning two documents must not match.
    texts += [
        make_text(5, 20) + "é",
        make_text(5, 20) + "è",
        make_text(6, 12)[:30],
        make_text(6, 12)[30:],
        make_text(6, 12),
    ]
    ids = random.Random(0).sample(range(800), len(texts))
    return [
        *zip(ids, texts),
        *EDGE_CASE_ROWS,
        (None, shared_line),
        (902, shared_line),
        (904, shared_line),
        (904, shared_line),
    ]


@pytest.mark.parametrize(
    "length, limits",
    [
        (50, {}),
        (50, {BLOCK_BYTES.setting: "30000", MAX_BROADCAST_BYTES.setting: "0"}),
        (8, {}),
    ],
)
def test_substring_dedup_matches_reference_implementation(
    spark, settings, length, limits
):
    rows = make_edge_case_corpus()
    with settings(limits):
        assert_rows(
            remove_repeats(create_input_df(spark, rows), length),
            reference_substring_dedup(rows, length),
        )


def test_sample_documents(spark, sample_tables, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_substring_dedup(sample_rows)
    ]
    assert_rows(repeat_removals(spark, sample_tables), expected)


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS, [(1, " ".join(make_random_words(1, 40)))]]
)
def test_tables_without_duplicate_substrings(spark, rows):
    assert_rows(
        remove_repeats(create_input_df(spark, rows)), reference_substring_dedup(rows)
    )


@example_settings(max_examples=1000)
@given(
    st.binary()
    | st.text("ab", max_size=80).map(str.encode)
    | st.text("abc").map(str.encode)
)
def test_suffix_array_sorts_all_suffixes(data):
    data *= 3
    assert build_suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
