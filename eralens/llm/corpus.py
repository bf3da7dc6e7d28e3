"""Corpus table readers and the document projections shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    md5,
    unhex,
    xxhash64,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def sanitized_text() -> Column:
    """Return ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def row_key() -> Column:
    """Hash id and text into a 16-byte surrogate key that works even with null or duplicate ids."""
    return unhex(md5(concat_ws(":", col("doc_id").cast("long"), xxhash64("text"))))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full sanitized ``text`` of every row."""
    return docs_df.select(col("doc_id").cast("long"), sanitized_text().alias("text"))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Like :func:`select_texts`, plus ``row_key`` for joining results back to their source rows."""
    return docs_df.select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        sanitized_text().alias("text"),
    )
