"""Byte-level BPE encoding by dynamic programming over prefixes, and the matching decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding
(Berglund and van der Merwe, 2023). So of the tokens that end at a given position, only one is
compatible with the last token of the preceding prefix. An Aho-Corasick automaton enumerates the
candidate suffixes of each prefix, so encoding takes linear time even for multi-megabyte words.
"""

import json
import math
import os
import sys
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from eralens.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    chunk_by_size,
    slice_text_batches,
)
from eralens.llm.broadcasts import broadcast_fields
from eralens.llm.corpus import select_texts
from eralens.llm.pieces import PreTokenizer, character_classes

# Each per-task cache (encoded pieces, pair compatibility) is cleared when it reaches this size.
_MAX_CACHE_BYTES = 36 << 20

_DECODED_SCHEMA = "doc_id long, ids array<int>, text string"

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer."""

    token_bytes: list[bytes]
    special_ids: dict[str, int]
    merge_ranks: dict[tuple[int, int], int]
    # Maps each reachable token to (merge rank, left id, right id); single bytes have rank -1.
    origins: dict[int, tuple[int, int, int]]

    def stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether two adjacent tokens are compatible, i.e. no merge crosses their boundary.

        Covers merges that apply while the tokens are built, and later ones below ``rank_limit``.
        Merges are undone in reverse rank order. Each boundary pair is eligible until another merge
        consumes one of its tokens; for equal ranks, the leftmost occurrence merges first.
        """
        while self.merge_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self.origins[left]
            right_rank, right_head, _ = self.origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a file of the ``tokenizers`` library; by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    Only plain byte-level BPE is accepted. Truncation and padding in the file are not applied.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    token_to_id = spec["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    id_to_bytes = {token_id: text.encode() for text, token_id in special_ids.items()}
    for text, token_id in token_to_id.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = bytes(map(char_to_byte.get, text))
    vocabulary = Vocabulary(
        token_bytes=[
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        special_ids=special_ids,
        merge_ranks={},
        origins={token_to_id[char]: (-1, -1, -1) for char in char_to_byte},
    )
    for rank, merge in enumerate(spec["model"]["merges"]):
        head, tail = merge.split(" ") if isinstance(merge, str) else merge
        left, right = token_to_id[head], token_to_id[tail]
        both_reachable = left in vocabulary.origins and right in vocabulary.origins
        if both_reachable and vocabulary.stay_apart(left, right, rank):
            vocabulary.merge_ranks[left, right] = rank
            vocabulary.origins[token_to_id[head + tail]] = (rank, left, right)
    return vocabulary


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 maps to itself; the rest start at U+0100."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + offset): byte for offset, byte in enumerate(remapped)
    }


class BoundedCache(dict):
    """A memoization cache limited by byte size, so memory stays bounded even with large keys."""

    def __init__(self, compute: Callable, most_bytes: int = _MAX_CACHE_BYTES):
        self._compute = compute
        self._most_bytes = most_bytes
        self._bytes = 0

    def __missing__(self, key):
        if self._bytes >= self._most_bytes:
            self.clear()
            self._bytes = 0
        value = self[key] = self._compute(key)
        self._bytes += sys.getsizeof(key) + sys.getsizeof(value)
        return value


def _make_piece_encoder(vocabulary: Vocabulary) -> Callable[[bytes], bytes]:
    """Build a memoized function that encodes a pre-tokenized piece as packed 32-bit token ids."""
    token_lengths = [len(token) for token in vocabulary.token_bytes]
    vocab_size = len(token_lengths)
    automaton = ahocorasick.Automaton()
    for token in vocabulary.origins:
        automaton.add_word(vocabulary.token_bytes[token].decode("latin-1"), token)
    automaton.make_automaton()
    is_compatible = BoundedCache(
        lambda pair: vocabulary.stay_apart(*divmod(pair, vocab_size))
    )
    special_ids = {
        text.encode(): token for text, token in vocabulary.special_ids.items()
    }

    def encode_piece(piece: bytes) -> bytes:
        if piece in special_ids:
            return array("i", [special_ids[piece]]).tobytes()
        last_tokens, position = [], -1
        for end, token in automaton.iter(piece.decode("latin-1")):
            if end > position:
                prefix_end = end - token_lengths[token]
                if (
                    prefix_end < 0
                    or is_compatible[last_tokens[prefix_end] * vocab_size + token]
                ):
                    last_tokens.append(token)
                    position = end
        ids = array("i")
        while position >= 0:
            ids.append(last_tokens[position])
            position -= token_lengths[last_tokens[position]]
        ids.reverse()
        return ids.tobytes()

    return BoundedCache(encode_piece).__getitem__


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full text and return ``doc_id`` and token ``ids``, without a shuffle.

    Special tokens in the text are recognized, but none are added. Null or empty text yields no
    ids. Rows are encoded independently, so null ids, duplicate rows and empty tables pass through.
    """
    encoder = _make_batch_encoder(docs_df.sparkSession, vocabulary)
    return select_texts(docs_df).mapInArrow(encoder, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    ids_df = encoded_df.select(
        encoded_df["doc_id"].cast("long"), encoded_df["ids"].cast("array<int>")
    )
    return ids_df.mapInArrow(
        _make_batch_decoder(ids_df.sparkSession, vocabulary), _DECODED_SCHEMA
    )


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    encoder, decoder = (
        factory(docs_df.sparkSession, vocabulary)
        for factory in (_make_batch_encoder, _make_batch_decoder)
    )
    return select_texts(docs_df).mapInArrow(
        lambda batches: decoder(encoder(batches)), _DECODED_SCHEMA
    )


def _make_batch_encoder(spark: SparkSession, vocabulary: Vocabulary) -> BatchTransform:
    get_vocabulary = broadcast_fields(spark, vocabulary)
    broadcast_classes = spark.sparkContext.broadcast(character_classes())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_piece = _make_piece_encoder(get_vocabulary())
        pre_tokenize = PreTokenizer(
            get_vocabulary().special_ids, broadcast_classes.value
        ).split
        for batch in slice_text_batches(batches):
            pieces, bounds = pre_tokenize(batch["text"].to_pylist())
            pieces = pieces.dictionary_encode()
            packed_ids = list(
                map(encode_piece, pieces.dictionary.to_numpy(zero_copy_only=False))
            )
            _, offsets, ids = (
                pa.array(packed_ids, pa.binary()).take(pieces.indices).buffers()
            )
            ids = np.frombuffer(ids, np.int32)
            ids_per_doc = to_list_array(
                ids, np.diff(np.frombuffer(offsets, np.int32)[bounds]) // 4
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_per_doc})

    return encode_batches


def _make_batch_decoder(spark: SparkSession, vocabulary: Vocabulary) -> BatchTransform:
    broadcast_tokens = spark.sparkContext.broadcast(vocabulary.token_bytes)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array([*broadcast_tokens.value, b""], pa.binary())
        unknown_id = len(broadcast_tokens.value)
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for start, stop in chunk_by_size(sizes + 1, SLICE_BYTES):
                chunk = batch.slice(start, stop - start)
                ids = chunk["ids"].flatten().fill_null(unknown_id).to_numpy()
                token_bytes = tokens.take(np.minimum(ids.view(np.uint32), unknown_id))
                doc_bytes = pc.binary_join(
                    to_list_array(token_bytes, sizes[start:stop]), b""
                ).to_pylist()
                decoded = [data.decode(errors="replace") for data in doc_bytes]
                yield chunk.append_column("text", pa.array(decoded, pa.string()))

    return decode_batches
