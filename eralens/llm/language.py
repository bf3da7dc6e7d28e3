"""Language identification for texts that may mix languages.

Each word's script determines its candidate languages, which are scored by character trigrams. The
Viterbi algorithm then finds the word labels that maximize the total score, minus a penalty for each
language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, struct

from eralens.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_run_starts,
)
from eralens.llm.broadcasts import broadcast_fields
from eralens.llm.characters import fold_code_points, folding_table, major_categories
from eralens.llm.corpus import sanitized_text
from eralens.plans.workspace import written

UNDETERMINED = "und"

# Unicode blocks of the major scripts. A mixed-script word is assigned the one listed last.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}

# Script 0 is reserved for non-letters, and script 1 for letters outside SCRIPT_RANGES.
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_TRIGRAM_BITS = 17
_NUM_TRIGRAM_BUCKETS = 1 << _TRIGRAM_BITS
_SMOOTHING = 0.01
_MIN_SCRIPT_FRACTION = 0.02
_EXCLUDED_SCORE = -1e4

# The model is broadcast and takes 0.5 MB per language.
_MAX_LANGUAGES = 200
_LANGUAGES_PER_FETCH = 16

# Viterbi batch size, measured as text bytes times the number of languages.
_LATTICE_CELLS = 8 << 20


@dataclass(frozen=True)
class _Alphabet:
    folding: np.ndarray
    scripts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Trigram bucket log probabilities and the scripts used, for each language."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def _build_alphabet() -> _Alphabet:
    scripts = np.ones(len(major_categories()), np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    return _Alphabet(folding_table("LM"), scripts * (major_categories() == "L"))


class _TokenizedTexts:
    """Texts split into words (runs of letters and marks), with a trigram centered on each character."""

    def __init__(self, texts: list[str], alphabet: _Alphabet):
        code_points, text_offsets = fold_code_points(texts, alphabet.folding)
        char_positions = np.flatnonzero(code_points)
        hashes = np.roll(code_points, 1)
        for next_chars in (code_points, np.roll(code_points, -1), 0):
            hashes *= np.uint32(0x9E3779B1)
            hashes += next_chars
        self.trigrams = (hashes[char_positions] >> (32 - _TRIGRAM_BITS)).astype(np.intp)
        self.firsts = find_run_starts(char_positions - np.arange(len(char_positions)))
        self.lengths = np.diff(self.firsts, append=len(char_positions))
        self.scripts = np.maximum.reduceat(
            alphabet.scripts.take(code_points[char_positions]), self.firsts
        )
        starts = char_positions[self.firsts]
        self.per_text = np.diff(np.searchsorted(starts, text_offsets))
        self.starts = starts - np.repeat(text_offsets[:-1], self.per_text)


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit a model from trigram and script counts over the full ``text`` of each row with a ``lang``.

    Rows with a null or ``und`` language and texts without letters are ignored. Duplicate rows are
    counted each time. Only a fixed-size set of counts per language is collected to the driver.
    """
    alphabet = broadcast_fields(examples.sparkSession, _build_alphabet())
    counts = written(
        examples.select(col("lang").cast("string"), sanitized_text().alias("text"))
        .filter(col("lang") != UNDETERMINED)
        .mapInArrow(
            lambda batches: _count_trigrams_and_scripts(batches, alphabet()),
            "lang string, slot long, n long",
        )
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
    )
    langs_with_letters = (
        counts.filter(col("slot") > _NUM_TRIGRAM_BUCKETS).select("lang").distinct()
    )
    languages = sorted(row.lang for row in langs_with_letters.take(_MAX_LANGUAGES + 1))
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    count_matrix = np.zeros(
        (len(languages), _NUM_TRIGRAM_BUCKETS + _NUM_SCRIPTS), np.float32
    )
    for start in range(0, len(languages), _LANGUAGES_PER_FETCH):
        batch_languages = languages[start : start + _LANGUAGES_PER_FETCH]
        batch = counts.filter(col("lang").isin(batch_languages)).toArrow()
        lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        count_matrix[lang_indices, batch["slot"].to_numpy()] = batch["n"].to_numpy()
    trigrams = count_matrix[:, :_NUM_TRIGRAM_BUCKETS]
    scripts = count_matrix[:, _NUM_TRIGRAM_BUCKETS:]
    scripts[:, 0] = 0
    frequencies = trigrams / trigrams.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING / _NUM_TRIGRAM_BUCKETS),
        scripts >= _MIN_SCRIPT_FRACTION * scripts.sum(axis=1, keepdims=True),
    )


def _count_trigrams_and_scripts(
    batches: Iterator[pa.RecordBatch], alphabet: _Alphabet
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts per language: trigram buckets first, then letters per script."""
    counts_by_lang = defaultdict(
        lambda: np.zeros(_NUM_TRIGRAM_BUCKETS + _NUM_SCRIPTS, np.int64)
    )
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_lang[language.as_py()]
            for start, stop in chunk_by_size(
                pc.binary_length(texts).to_numpy() + 1, SLICE_BYTES
            ):
                words = _TokenizedTexts(texts[start:stop].to_pylist(), alphabet)
                counts[:_NUM_TRIGRAM_BUCKETS] += np.bincount(
                    words.trigrams, minlength=_NUM_TRIGRAM_BUCKETS
                )
                np.add.at(counts[_NUM_TRIGRAM_BUCKETS:], words.scripts, words.lengths)
            if len(counts_by_lang) > _MAX_LANGUAGES:
                raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    for language, counts in counts_by_lang.items():
        slots = np.flatnonzero(counts)
        names = pa.repeat(language, len(slots))
        yield pa.record_batch({"lang": names, "slot": slots, "n": counts[slots]})


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi paths of the sequences concatenated in ``scores[label, position]``.

    Each step is vectorized across all sequences, sorted longest first. Ties prefer keeping the
    current label, then the lowest label index.
    """
    ranks = np.empty(len(lengths), np.int64)
    ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    steps = concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = sizes_to_offsets(np.bincount(steps))
    slots = step_offsets[steps] + np.repeat(ranks, lengths)
    lattice = np.empty_like(scores)
    lattice[:, slots] = scores
    transitions = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for (prev_start, start), (_, stop) in pairwise(pairwise(step_offsets.tolist()))
    ]
    for prev, curr in transitions:
        prev_scores = lattice[:, prev]
        prev_scores -= prev_scores.max(axis=0)
        lattice[:, curr] += np.maximum(prev_scores, -penalty)
    labels = lattice.argmax(axis=0)
    keep_label = lattice >= -penalty
    columns = np.arange(len(steps))
    for prev, curr in reversed(transitions):
        np.copyto(
            labels[prev], labels[curr], where=keep_label[labels[curr], columns[prev]]
        )
    return labels[slots]


def _score_words(
    texts: list[str], model: LanguageModel, alphabet: _Alphabet
) -> list[np.ndarray]:
    """Return each word's language scores, script, start and length, and each text's word count."""
    chunks = []
    for start, stop in chunk_by_size([len(text) + 1 for text in texts], SLICE_BYTES):
        words = _TokenizedTexts(texts[start:stop], alphabet)
        scores = np.array(
            [
                np.add.reduceat(log_probs[words.trigrams], words.firsts)
                for log_probs in model.log_probabilities
            ]
        )
        is_candidate = model.uses_script[:, words.scripts]
        best_scores = np.where(is_candidate, scores, scores.min(axis=0)).max(axis=0)
        scores = np.where(
            is_candidate, scores - best_scores, np.float32(_EXCLUDED_SCORE)
        )
        scores -= scores.max(axis=0)
        chunks.append(
            (scores, words.scripts, words.starts, words.lengths, words.per_text)
        )
    return [np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)]


def _identify_batch(
    texts: list[str], model: LanguageModel, alphabet: _Alphabet, penalty: float
) -> pa.StructArray:
    scores, scripts, starts, lengths, word_counts = _score_words(texts, model, alphabet)
    num_texts = len(texts)
    names = pa.array([*model.languages, UNDETERMINED])
    labels = viterbi_decode(scores, word_counts, penalty)
    text_ids = np.repeat(np.arange(num_texts), word_counts)

    known_letters = lengths * model.uses_script.any(axis=0)[scripts]
    group_ids = labels * num_texts + text_ids
    letter_counts = np.bincount(
        group_ids, known_letters, len(scores) * num_texts
    ).reshape(-1, num_texts)
    top_langs = letter_counts.argmax(axis=0)
    total_letters = np.bincount(text_ids, lengths * (scripts > 0), num_texts)
    is_top_lang = labels == top_langs[text_ids]
    log_likelihoods = np.array(
        [
            np.bincount(text_ids, lang_scores * is_top_lang, num_texts)
            for lang_scores in scores
        ]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    confidence = likelihoods[top_langs, np.arange(num_texts)] / likelihoods.sum(axis=0)

    first_words = find_run_starts(group_ids)
    last_words = first_words + np.diff(first_words, append=len(group_ids)) - 1
    spans = pa.StructArray.from_arrays(
        [
            names.take(labels[first_words]),
            starts[first_words],
            starts[last_words] + lengths[last_words],
        ],
        ["lang", "start", "end"],
    )
    return pa.StructArray.from_arrays(
        [
            names.take(np.where(total_letters > 0, top_langs, len(scores))),
            confidence * letter_counts.max(axis=0) / np.maximum(total_letters, 1),
            to_list_array(
                spans, np.bincount(text_ids[first_words], minlength=num_texts)
            ),
        ],
        ["lang_pred", "score", "spans"],
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, penalty: float
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``spans`` for the ``text`` column."""
    spans_type = "array<struct<lang:string,start:long,end:long>>"
    return_type = f"struct<lang_pred:string,score:double,spans:{spans_type}>"
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(return_type)
    broadcast_model = broadcast_fields(spark, model)
    alphabet = broadcast_fields(spark, _build_alphabet())
    chunk_bytes = _LATTICE_CELLS // max(len(model.languages), 4)

    def predict(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy() + 1
        order = np.argsort(sizes)
        tables = (broadcast_model(), alphabet())
        predictions = [
            _identify_batch(texts.take(order[start:stop]).to_pylist(), *tables, penalty)
            for start, stop in chunk_by_size(sizes[order], chunk_bytes)
        ]
        return pa.concat_arrays(predictions).take(np.argsort(order))

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter.
    return arrow_udf(predict, return_type).asNondeterministic()(sanitized_text())


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 30.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for every row, without a shuffle.

    ``spans`` label the whole text, with offsets in code points. ``lang_pred`` is the language whose
    spans contain the most letters, with ties broken by name. ``score`` is its fraction of the letters
    times its probability over those spans, so it is 0 for a script that no language uses.

    Null texts, texts without letters, and all texts if the model has no languages get ``und`` with
    score 0. Predictions depend only on the text: null ids, duplicate rows and empty inputs pass
    through.
    """
    prediction = _predict_language(docs.sparkSession, model, switch_penalty)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    switch_penalty: float = 30.0,
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, and store it in ``lang``.

    A model with no languages cannot score words, so all rows containing a letter are kept unchanged.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    prediction = _predict_language(docs.sparkSession, model, switch_penalty)
    return (
        docs.select(struct("*").alias("row"), prediction.alias("found"))
        .filter(
            (col("found.lang_pred") != UNDETERMINED) & (col("found.score") >= min_score)
        )
        .select(col("row").withField("lang", col("found.lang_pred")).alias("row"))
        .select("row.*")
    )
