import random
import re

import pytest

from eralens.llm import licenses
from eralens.llm.license_templates import KEY_PHRASES, LICENSE_NOTICES
from eralens.llm.licenses import scan_licenses
from eralens.llm.queries import license_labels
from eralens.plans.limits import MAX_BROADCAST_BYTES
from eralens.plans.workspace import settled, written
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows,
    make_random_words,
    create_input_df,
)
from tests.support import physical_plan


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_phrase_spans(text, templates=KEY_PHRASES):
    words = tokenize(text)
    phrases = [(label, tokenize(phrase)) for label, phrase in templates]
    return [
        (start, start + len(phrase), number, label, 1.0)
        for start in range(len(words))
        for number, (label, phrase) in enumerate(phrases)
        if words[start : start + len(phrase)] == phrase
    ]


@pytest.fixture
def scan_plans(spark, monkeypatch):
    """The plans of a scan's intermediate results and of its result, as one text."""
    plans = []

    def recording(keep):
        def recorded(rows):
            plans.append(physical_plan(rows))
            return keep(rows)

        return recorded

    for keep in (settled, written):
        monkeypatch.setattr(licenses, keep.__name__, recording(keep), raising=False)
    result = scan_licenses(create_input_df(spark, EDGE_CASE_ROWS))
    return "\n".join([*plans, physical_plan(result)])


def test_phrases_are_found_at_every_place(spark):
    chance = random.Random(0)
    parts = [
        "cc ",
        "CC-",
        "by_",
        "BY ",
        "é",
        "general public\n",
        "License ",
        "all rights ",
        "x",
    ]
    parts += ["reserved.", "all ", "rıghts ", " "]
    texts = [
        "".join(chance.choices(parts, k=chance.randint(1, 20))) for _ in range(1500)
    ]
    texts += [
        "cc by " * 5000,
        " ".join(make_random_words(1, 200_000)) + " all rights reserved",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, "cc by"), (902, "CC BY")] * 2]
    expected = [
        (doc_id, len(tokenize(text)), find_phrase_spans(text)) for doc_id, text in rows
    ]
    assert_rows(scan_licenses(create_input_df(spark, rows), KEY_PHRASES), expected)


def test_only_ascii_characters_other_than_letters_and_digits_part_words(spark):
    points = [*range(0x300), 0x2003, 0x2028, 0x3000, 0xFEFF, 0xFFFD, 0x1F600, 0x10FFFF]
    rows = [*((point, f"cc{chr(point)}by") for point in points), *EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(tokenize(text)), find_phrase_spans(text)) for doc_id, text in rows
    ]
    assert_rows(scan_licenses(create_input_df(spark, rows), KEY_PHRASES), expected)


def test_words_are_matched_without_a_list_of_ranges(scan_plans):
    patterns = re.findall(r"regexp_extract_all\(.*?, (\[.*?\]\+), 0\)", scan_plans)
    assert patterns and not any("-" in pattern for pattern in patterns)


def test_grams_are_filtered_by_their_first_word_in_generated_code(scan_plans):
    assert re.search(r"Filter .* INSET ", scan_plans)
    tokenizing = [
        line for line in scan_plans.splitlines() if "regexp_extract_all" in line
    ]
    assert tokenizing and not any(
        "translate" in line or "lambda" in line for line in tokenizing
    )


def test_texts_are_split_into_words_once(scan_plans):
    assert scan_plans.count("regexp_extract_all") == 1


@pytest.mark.parametrize(("gram_words", "broadcast_bytes"), [(3, 1 << 20), (4, 0)])
def test_only_ascii_capitals_are_folded(spark, settings, gram_words, broadcast_bytes):
    # The wordings are made up for the test. U+212A is the Kelvin sign, whose lower case is "k".
    templates = [
        ("one", "Künstler"),
        ("two", "ÉTAT Libre"),
        ("three", "Keep It Öffentlich"),
    ]
    texts = [
        "KüNSTLER",
        "KÜNSTLER",
        "x État LIBRE",
        "état libre",
        "kEEP IT ÖFFENTLICH künstler",
    ]
    texts += [
        "\u212aeep it Öffentlich",
        "keep İt Öffentlich",
        "keep it öffentlich",
        "keep it",
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(None, texts[2]), (902, texts[4])] * 2,
    ]
    expected = [
        (key, len(tokenize(text)), find_phrase_spans(text, templates))
        for key, text in rows
    ]
    with settings({MAX_BROADCAST_BYTES.setting: str(broadcast_bytes)}):
        assert_rows(
            scan_licenses(create_input_df(spark, rows), templates, gram_words), expected
        )


def test_templates_without_words_match_nothing(spark):
    expected = [(doc_id, len(tokenize(text)), []) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows(
        scan_licenses(create_input_df(spark, EDGE_CASE_ROWS), [("blank", " - ")]),
        expected,
    )


def test_edited_notices_are_found_across_diagonals(spark):
    notice = [word.decode() for word in tokenize(dict(LICENSE_NOTICES)["mit"])]
    shifted = notice[:12] + ["two", "more"] + notice[12:30] + notice[31:]
    scrambled = [word for at in range(45, -1, -5) for word in notice[at : at + 5]]
    texts = [
        shifted,
        notice + make_random_words(1, 30) + notice,
        notice[:25],
        scrambled,
    ]
    rows = [
        (number, " ".join(make_random_words(2, 7) + words))
        for number, words in enumerate(texts)
    ]
    found = {
        row.doc_id: row.spans
        for row in scan_licenses(create_input_df(spark, rows)).collect()
    }
    size = len(notice)
    assert [
        [(s.start, s.end, s.label, s.coverage) for s in found[n]] for n in range(4)
    ] == [
        [(7, 8 + size, "mit", (size - 1) / size)],
        [(7, 7 + size, "mit", 1.0), (37 + size, 37 + 2 * size, "mit", 1.0)],
        [],
        [],
    ]


def test_sample_documents(spark, sample_tables, sample_rows):
    found = {row.doc_id: row for row in license_labels(spark, sample_tables).collect()}
    for doc_id, text in sample_rows:
        spans, row = find_phrase_spans(text), found[doc_id]
        starts = [span[0] for span in spans] or [None]
        labels = {span[3] for span in spans}
        base = len(spans), starts[0], starts[-1], ",".join(sorted(labels))
        assert row[:6] == (doc_id, len(tokenize(text)), *base)
        assert labels <= set(row.labels.split(","))
        assert ("mit" in row.labels) == ("MIT License" in text)


def test_empty_table(spark):
    assert scan_licenses(create_input_df(spark, [])).count() == 0
