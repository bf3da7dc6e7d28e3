"""Corpus pipeline: language ID, near-deduplication, decontamination, PII masking and BPE.

Every stage takes the session, the previous stage's output and the input table directory. All but
the last return the ``documents`` schema; other columns are dropped. Every stage accepts an empty
DataFrame, and texts are never truncated.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from eralens.llm import bpe
from eralens.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from eralens.llm.decontamination import drop_contaminated
from eralens.llm.jaccard import drop_near_duplicates
from eralens.llm.language import fit_language_model, filter_by_language_score
from eralens.llm.personal_data import fit_span_classifier, mask_personal_data
from eralens.plans.workspace import create_scratch_dir
from eralens.session import get_or_create_session
from eralens.storage.locations import Location
from eralens.storage.store import TableStore

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def _set_default_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, since executors retain batch buffers between stages."""
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the labelled documents, set ``lang``, and drop rows without a clear language.

    Null texts and texts without letters are dropped. A null ``lang`` is filled in, unless no row
    is labelled, in which case the remaining rows pass through unchanged. Duplicate rows are kept.
    """
    _set_default_batch_size(spark)
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null ids sort last. Null and blank texts are never treated as duplicates and are kept.
    """
    _set_default_batch_size(spark)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item. Nulls and clean duplicates are kept."""
    _set_default_batch_size(spark)
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Keeps every row and preserves nulls."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    masked = mask_personal_data(docs, fit_span_classifier(docs))
    return masked.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, decoded ``text`` and ``n_tokens``. Null text counts as empty."""
    _set_default_batch_size(spark)
    tokens = bpe.encode_and_decode(docs, bpe.load_vocabulary())
    return tokens.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_people),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each as Parquet to the shared scratch directory."""
    return run_pipeline_to_store(
        spark, sf_dir, TableStore(spark, create_scratch_dir(spark))
    )


def run_pipeline_to_store(
    spark: SparkSession, sf_dir: str, store: TableStore
) -> DataFrame:
    """Write each stage's output to a table named after the stage, and return the last one.

    An interrupted run resumes after its last completed stage. The input must not change between
    runs, and a store created from a different input directory raises ``ValueError``.
    """
    source = Location(spark, sf_dir).uri
    if (stored_source := store.snapshot().notes.get("source", source)) != source:
        raise ValueError(f"{store.root.uri} holds the results for {stored_source}")
    batch_size_was_set = _BATCH_SETTING in spark.conf.getAll
    docs = read_corpus_table(spark, sf_dir)
    try:
        for name, stage in STAGES:
            if not store.snapshot().has(name):
                with store.commit() as commit:
                    commit.notes["source"] = source
                    commit.replace(name, stage(spark, docs, sf_dir))
            docs = store.read(name)
    finally:
        if not batch_size_was_set:
            spark.conf.unset(_BATCH_SETTING)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print how many documents each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="holds documents and benchmark as Parquet"
    )
    parser.add_argument("--output", required=True, help="gets one table per stage")
    options = parser.parse_args(arguments)
    spark = get_or_create_session("corpus pipeline")
    store = TableStore(spark, options.output)
    run_pipeline_to_store(spark, options.input, store)
    for name, _ in STAGES:
        print(name, store.read(name).count())


if __name__ == "__main__":
    main()
