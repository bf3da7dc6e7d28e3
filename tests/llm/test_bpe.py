import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from eralens.llm import bpe
from eralens.llm.queries import token_round_trips
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows,
    make_random_words,
    create_input_df,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_matches_reference_tokenizer_and_round_trips(
    spark, library, vocabulary
):
    rng = random.Random(0)
    fragments = [
        *"ab e1٣½'.!-=\n\t\r\x00\x1c\x85\xa0 　é日😀",
        "'s",
        "'LL",
        "  ",
        "<|endoftext|>",
    ]
    tokens = [token.decode(errors="ignore") for token in vocabulary.token_bytes]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(2000)]
    texts += ["".join(rng.choices(tokens, k=30)).replace(" ", "") for _ in range(2000)]
    texts += [
        unit * count
        for unit in ("a", "ab", " ", "=", "0", "\n")
        for count in range(1, 70)
    ]
    texts += [
        "".join(make_random_words(1, 20_000)),
        " ".join(make_random_words(2, 100_000)),
        "\n".join(tokens),
    ]
    rows = [*enumerate(texts, start=1000), *EDGE_CASE_ROWS]
    result_df = bpe.decode(
        bpe.encode(create_input_df(spark, rows), vocabulary), vocabulary
    )
    assert_rows(
        result_df,
        [
            (doc_id, encode_with_reference(library, text), text or "")
            for doc_id, text in rows
        ],
    )


def test_special_tokens_require_exact_match(spark, library, vocabulary):
    eos = "<|endoftext|>"
    rows = list(
        enumerate(
            [eos, eos * 2, f"a {eos} b", f"<{eos}>", eos[:5], eos[5:], eos.upper()]
        )
    )
    assert encode_with_reference(library, eos) == [vocabulary.special_ids[eos]]
    result_df = bpe.encode_and_decode(create_input_df(spark, rows), vocabulary)
    assert_rows(
        result_df,
        [(doc_id, encode_with_reference(library, text), text) for doc_id, text in rows],
    )


def test_sample_documents(spark, sample_tables, sample_rows, library):
    def compute_digests(doc_id, text):
        ids = encode_with_reference(library, text)
        outputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
        )

    assert_rows(
        token_round_trips(spark, sample_tables),
        [compute_digests(*row) for row in sample_rows],
    )


def test_decode_handles_invalid_and_truncated_ids(spark, library, vocabulary):
    word_ids = encode_with_reference(library, "word")
    truncated_ids = encode_with_reference(library, "😀")[:1]
    rows = [(1, None), (2, []), (3, [None, -1, *word_ids, 10**6]), (4, truncated_ids)]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), vocabulary
    )
    assert_rows(
        decoded_df.drop("ids"),
        [(1, ""), (2, ""), (3, "word"), (4, library.decode(truncated_ids))],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_empty_table(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_input_df(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )


def test_cache_size_stays_bounded_with_long_keys():
    cache = bpe.BoundedCache(bytes.upper, most_bytes=100_000)
    for i in range(100):
        pretoken = b"acgt" * 2500 + b"a" * i
        assert cache[pretoken] is cache[pretoken] == pretoken.upper()
        assert sum(
            len(key) + len(value) for key, value in cache.items()
        ) < 100_000 + 2 * len(pretoken)
