"""Formatting rows as text lines and parsing those lines back into rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    regexp_extract,
    size,
    split,
)

from eralens.functions.text import format_value, format_vector_line
from eralens.functions.times import LABEL_ZONE, window_label
from eralens.operators.projection import compute_fields


def vector_lines(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Add a ``line`` column containing the key and vector values, separated by commas."""
    return df.withColumn("line", format_vector_line(col(key_col), col(vector_col)))


def parse_vector_lines(lines: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Parse :func:`vector_lines` output. Keys must not contain commas; parsed keys never do."""
    parts = split("line", ",")
    values = F.slice(parts, 2, size(parts) - 1).cast("array<double>")
    return lines.withColumns({key_col: parts[0], vector_col: values}).drop("line")


def labelled_lines(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Add a ``line`` column of ``label: value`` pairs in ``fields`` order, without escaping."""
    data_types = [field.dataType for field in compute_fields(df, fields).schema]
    pairs = [
        concat(lit(f"{label}: "), format_value(expr, data_type))
        for (label, expr), data_type in zip(fields.items(), data_types)
    ]
    return df.withColumn("line", concat_ws(", ", *pairs))


def era_report_fields() -> dict[str, Column]:
    """Return the era report's label-to-column mapping, for rows with ``era`` and ``means``."""
    return {"era": col("era"), "mean_factor_scores": col("means")}


def parse_era_report(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``era`` and ``means``. Eras must not contain commas; parsed eras never do."""
    era_label, means_label = era_report_fields()
    pattern = rf"(?s)\A{era_label}: ([^,]*), {means_label}: \[(.*)\]\z"
    means = split(regexp_extract("line", pattern, 2), ", ").cast("array<double>")
    parsed = lines.withColumns(
        {"era": regexp_extract("line", pattern, 1), "means": means}
    )
    return parsed.drop("line")


def label_windows(df: DataFrame, prefix: str, time_zone: str = LABEL_ZONE) -> DataFrame:
    """Return one row per ``window``, with its output labels and a flag for label collisions."""
    window = col("window")
    labelled = df.groupBy(window).agg(count("*").alias("row_count"))
    labelled = labelled.withColumn(
        "window_label", window_label(window, prefix, time_zone)
    )
    return labelled.select(
        window["start"].alias("window_start"),
        window["end"].alias("window_end"),
        "window_label",
        window_label(window, "", time_zone).alias("folder_label"),
        (count("*").over(Window.partitionBy("window_label")) > 1).alias("label_shared"),
        "row_count",
    )
