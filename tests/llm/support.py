"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_NAMES = """
    row_key row found spans score start end node label shingles n_shingles component_id block blob
    keys ids words kept removed hash place template bucket mark segment owner matches anchor n
""".split()

EDGE_CASE_ROWS = [
    (-5, None),
    (900, ""),
    (901, " \t\r\n\x0b\x0c "),
    (None, "a row without an id"),
    (None, None),
    (902, "one of two rows with this id"),
    (902, "the other of them"),
    (903, "a row that comes twice"),
    (903, "a row that comes twice"),
    (2**62, "\x00 \U0001f600 İ K ß é     日本語"),
]


def make_random_words(seed, count, alphabet="abcdefghijklmnoprstuvwé"):
    """Return a list of ``count`` random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def replace_random_words(words, seed, num_edits):
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return words


def create_input_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.select("*", *(lit("clash").alias(name) for name in CLASHING_NAMES))


def plain(value):
    """Recursively convert Rows to tuples and bytearrays to bytes."""
    if isinstance(value, tuple):
        return tuple(map(plain, value))
    if isinstance(value, list):
        return [plain(item) for item in value]
    return bytes(value) if isinstance(value, bytearray) else value


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected tuples, ignoring order."""
    actual = sorted(plain(df.collect()), key=repr)
    expected = sorted(expected, key=repr)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row
