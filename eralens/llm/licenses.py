"""License detection using n-gram matching and diagonal voting.

Each word n-gram in a document is joined on its hash to the template n-grams. A match votes for its
diagonal: its position in the document minus its offset in the template. An exact copy of a template
lies on one diagonal, while inserted or deleted words shift the remainder to a neighboring one.
Neighboring diagonals are therefore merged, and each span is verified by the fraction of the template
that its matches cover in order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode_outer,
    flatten,
    isnull,
    lag,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from eralens.llm.corpus import select_keyed_texts
from eralens.llm.license_templates import TEMPLATES
from eralens.plans.joins import prepare_lookup
from eralens.plans.workspace import settled, written

# Java's POSIX classes are ASCII-only and take one lookup, while explicit ranges are tried in turn.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Each gap between diagonals may be one word per this many template words. Shorter templates must
# match exactly.
_WORDS_PER_SHIFT = 8


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    ngram_size: int = 3,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Match license templates and return ``doc_id``, ``n_words`` and ``spans`` for every row.

    ``templates`` are (label, text) pairs. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A span has ``start`` and ``end`` word offsets (zero-based, end
    exclusive), a ``template`` index, a ``label`` and a ``coverage``; spans are sorted by these
    fields. Templates under eight words must match exactly, and every occurrence is reported.

    Null text is treated as empty, and long texts are not truncated. Null ids and duplicate rows get
    their own results, and an empty input returns no rows. Only matches are shuffled, keyed by
    document.
    """
    keyed_docs = select_keyed_texts(docs)
    templates_df = docs.sparkSession.range(1).select(
        posexplode(lit([text for _, text in templates])).alias("template", "text")
    )
    templates_df = templates_df.select(
        "template", _extract_words().alias("words")
    ).filter(F.size("words") > 0)
    templates_df = templates_df.withColumn(
        "size", least(F.size("words"), lit(ngram_size))
    )
    # Checkpointing preserves the scan's partitions, so no task groups more than one split's votes.
    scanned = settled(_match_template_ngrams(keyed_docs, templates_df, ngram_size))
    votes = scanned.filter(~col("is_end"))
    end_markers = scanned.filter("is_end")
    spans = _verify_chains(_merge_diagonals(votes), min_coverage)
    label = lit([label for label, _ in templates])[col("template")]
    span = struct("start", "end", "template", label.alias("label"), "coverage")
    spans_by_doc = spans.groupBy("row_key").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return (
        end_markers.select(
            "doc_id", "row_key", col("place").cast("long").alias("n_words")
        )
        .join(written(spans_by_doc), "row_key", "left")
        .select("doc_id", "n_words", coalesce("spans", array()).alias("spans"))
    )


def _extract_words() -> Column:
    return regexp_extract_all("text", lit(_WORD_PATTERN), 0)


def _ascii_lower(word: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is faster, but would also lowercase non-ASCII letters."""
    is_ascii = length(word) == octet_length(word)
    translated = translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return when(is_ascii, lower(word)).otherwise(translated)


def _build_ngrams(ngram_size: int) -> Column:
    """Build an n-gram struct at every position in ``words``, padded with nulls past the end."""
    shifted = [
        F.slice("words", shift + 1, F.size("words")) for shift in range(ngram_size)
    ]
    return arrays_zip(*(words.alias(f"word{i}") for i, words in enumerate(shifted)))


def _match_template_ngrams(
    docs: DataFrame, templates_df: DataFrame, ngram_size: int
) -> DataFrame:
    """Join document and template n-grams on hash, then compare words to rule out collisions.

    Each document also emits a sentinel row after its last word, flagged ``is_end``. Its position is
    the word count, which avoids reading and tokenizing the text a second time.
    """
    fields = [f"word{shift}" for shift in range(ngram_size)]

    def lowercase_ngram(column: str) -> Column:
        return struct(
            *(_ascii_lower(col(column)[field]).alias(field) for field in fields)
        )

    def hash_ngram(column: str, size: int) -> Column:
        return xxhash64(*(col(column)[field] for field in fields[:size]))

    template_ngrams = (
        templates_df.select(
            "template",
            "size",
            F.size("words").alias("length"),
            posexplode(_build_ngrams(ngram_size)).alias("offset", "expected"),
        )
        .filter(col("offset") + col("size") <= col("length"))
        .withColumn("expected", lowercase_ngram("expected"))
    )
    sizes, first_words = template_ngrams.agg(
        collect_set("size"), collect_set("expected.word0")
    ).first()
    sizes = sizes or [ngram_size]
    template_hashes = [
        when(col("size") == size, hash_ngram("expected", size)) for size in sizes
    ]
    doc_hashes = array(*(hash_ngram("gram", size) for size in sizes))
    is_end = col("is_end")
    votes = (
        docs.select(
            "doc_id",
            "row_key",
            array_append(_extract_words(), lit(None)).alias("words"),
        )
        .select(
            "doc_id",
            "row_key",
            posexplode(_build_ngrams(ngram_size)).alias("place", "gram"),
        )
        .withColumn("is_end", isnull("gram.word0"))
        # Most words do not start any template n-gram, so filter them out before hashing and joining.
        .filter(is_end | _ascii_lower(col("gram.word0")).isin(first_words))
        .withColumn("gram", lowercase_ngram("gram"))
        .withColumn("hash", explode_outer(when(~is_end, doc_hashes)))
        .join(
            prepare_lookup(
                template_ngrams.withColumn("hash", coalesce(*template_hashes))
            ),
            "hash",
            "left",
        )
    )
    for shift in range(ngram_size):
        words_match = col(f"gram.word{shift}") == col(f"expected.word{shift}")
        votes = votes.filter(is_end | (col("size") <= shift) | words_match)
    return votes.drop("hash", "gram", "expected")


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge neighboring diagonals into bands, with votes sorted by document position."""
    group_cols = ["row_key", "template", "size", "length"]
    diagonals = votes.groupBy(
        *group_cols, (col("place") - col("offset")).alias("diagonal")
    ).agg(collect_set(struct("place", "offset")).alias("votes"))
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    return (
        diagonals.withColumn("apart", gap * _WORDS_PER_SHIFT > col("length"))
        .withColumn("band", count_if("apart").over(window))
        .groupBy(*group_cols, "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_chains(bands: DataFrame, min_coverage: float) -> DataFrame:
    """Chain votes that advance in both document and template, then filter the chains by coverage."""
    size = col("size")

    def extend_chain(chain: Column, vote: Column) -> Column:
        gain = least(
            size, vote["place"] - chain["place"], vote["offset"] - chain["offset"]
        )
        return when(gain > 0, vote.withField("words", chain["words"] + gain)).otherwise(
            chain
        )

    first_vote = col("votes")[0]
    chain = aggregate("votes", first_vote.withField("words", size), extend_chain)
    threshold = when(col("length") < _WORDS_PER_SHIFT, 1.0).otherwise(min_coverage)
    return (
        bands.withColumn("chain", chain)
        .withColumn("coverage", col("chain.words") / col("length"))
        .filter(col("coverage") >= threshold)
        .withColumns({"start": first_vote["place"], "end": col("chain.place") + size})
    )
