"""Predefined queries that run each corpus operator over its full table with default parameters.

Each returns one row per document. Long outputs are reduced to SHA-256 digests, so results are cheap
to compare across runs or systems.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from eralens.llm import bpe
from eralens.llm.chat import format_conversations, extract_masked_text, parse_turns
from eralens.llm.corpus import read_corpus_table
from eralens.llm.decontamination import flag_contaminated
from eralens.llm.jaccard import cluster_by_jaccard
from eralens.llm.language import fit_language_model, identify_languages
from eralens.llm.license_templates import KEY_PHRASES
from eralens.llm.licenses import scan_licenses
from eralens.llm.personal_data import find_personal_data, fit_span_classifier
from eralens.llm.personal_data_rules import KINDS
from eralens.llm.quality import fit_likelihood_ratios, evaluate_quality
from eralens.llm.repeats import remove_repeats
from eralens.llm.secret_scan import GENERIC_RULES, scan_for_secrets
from eralens.plans.workspace import create_scratch_dir


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate cluster and link count."""
    clusters = cluster_by_jaccard(read_corpus_table(spark, tables_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's counts of ``certain`` PII by kind, plus all detected spans."""
    docs = read_corpus_table(spark, tables_dir)
    detections = find_personal_data(docs, fit_span_classifier(docs))
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return _build_span_report(
        detections, certain_spans, [kind.name for kind in KINDS if kind.certain]
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and training targets parsed from the output.

    Unlike formatting, hashing requires the whole conversation in a single row.
    """

    def concat_segments(field: str) -> Column:
        return array_join(col("segments")[field], "")

    def format_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    segment = struct(
        isnull("segment"),
        "segment",
        array_join(transform("turns", format_turn), "").alias("lines"),
        extract_masked_text(col("text"), col("loss_mask")).alias("trained"),
    )
    return (
        format_conversations(turns)
        .withColumn("turns", parse_turns(col("text")))
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(segment)).alias("segments"),
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(concat_segments("lines"), 256).alias("turns_sha256"),
            length(concat_segments("trained")).cast("long").alias("loss_chars"),
            sha2(concat_segments("trained"), 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, with a 20% ``held_out`` split excluded from training."""
    docs = read_corpus_table(spark, tables_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    spans = _format_spans(col("spans"), "lang")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", spans.alias("spans")
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's generic secret counts by kind and all spans, using a fresh ledger."""
    detections = scan_for_secrets(
        read_corpus_table(spark, tables_dir), create_scratch_dir(spark)
    )
    kinds = [rule.kind for rule in GENERIC_RULES]
    generic_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return _build_span_report(
        detections.withColumnRenamed("findings", "spans"), generic_spans, kinds
    )


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    decoded = bpe.encode_and_decode(
        read_corpus_table(spark, tables_dir), bpe.load_vocabulary()
    )
    return decoded.select(
        "doc_id",
        _size_as_long(col("ids")).alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's contamination flag, highest similarity and benchmark match spans."""
    benchmark = read_corpus_table(spark, tables_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, tables_dir), benchmark).select(
        "doc_id",
        "contaminated",
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        _format_spans(col("matches"), "item_id").alias("matches"),
    )


def repeat_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and a digest of the remaining bytes."""
    return remove_repeats(read_corpus_table(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _size_as_long(col("removed")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's license key-phrase matches, all labels and best template coverage."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    phrases = F.filter("spans", lambda span: span["template"] < len(KEY_PHRASES))
    return scan_licenses(read_corpus_table(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        _size_as_long(phrases).alias("n_base"),
        array_min(phrases["start"]).cast("long").alias("first_word"),
        array_max(phrases["start"]).cast("long").alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each document's quality, using the documents labeled as good as the trusted set."""
    docs = read_corpus_table(spark, tables_dir)
    trusted = read_corpus_table(spark, tables_dir, "labels").filter(col("quality") == 1)
    scored = evaluate_quality(docs, fit_likelihood_ratios(docs, trusted))
    return scored.select(*scored.drop("score").columns, "score")


def _size_as_long(items: Column) -> Column:
    return size(items).cast("long")


def _format_spans(spans: Column, label_field: str = "kind") -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
    )
    return array_join(entries, ",")


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: list[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return _size_as_long(
            F.filter(base_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    return detections.select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )
