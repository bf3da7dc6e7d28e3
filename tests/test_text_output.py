import math
from datetime import timedelta
from decimal import Decimal
from urllib.parse import unquote

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, session_window, size

from eralens.functions.text import format_double
from eralens.jobs.reports import run_daily_report, run_era_report
from eralens.operators.formatting import labelled_lines
from eralens.queries import sql_parts as sql
from eralens.queries import text
from eralens.sinks.text import read_windowed, write_labelled, write_windowed
from eralens.sources.tables import read_table
from tests.handmade import START
from tests.support import assert_same_rows, create_df, collect_rows, run_duckdb_query


def java_form(value):
    if not math.isfinite(value):
        return "NaN" if math.isnan(value) else "-Infinity"[value > 0 :]
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    decimal_value = Decimal(repr(value)).normalize()
    first, *rest = map(str, decimal_value.as_tuple().digits)
    return f"{'-' * (value < 0)}{first}.{''.join(rest) or 0}E{decimal_value.adjusted()}"


def format_report_line(row):
    era = "null" if row["era"] is None else row["era"]
    return (
        f"era: {era}, mean_factor_scores: [{', '.join(map(java_form, row['means']))}]"
    )


def list_data_files(root_dir):
    return [
        path
        for path in root_dir.rglob("*")
        if path.is_file() and path.name[0] not in "._"
    ]


@pytest.fixture
def events(spark):
    rows = [(number, START + timedelta(minutes=number**2)) for number in range(12)]
    return create_df(spark, rows, "number int, time timestamp")


def test_format_double_uses_shortest_round_trip_representation(spark):
    rng = np.random.default_rng(1)
    values = [
        *(
            0.0,
            -0.0,
            3.0,
            0.001,
            9.99e-4,
            9999999.0,
            1e7,
            2e23,
            -1e23,
            math.inf,
            -math.inf,
        ),
        *(10 ** rng.uniform(-30, 30, 3000)).tolist(),
        *(2.0**exponent for exponent in range(-1000, 1024, 3)),
    ]
    formatted_df = create_df(spark, zip(values), "x double").select(
        "x", format_double(col("x"))
    )
    for value, formatted in formatted_df.collect():
        expected = java_form(value)
        assert float(formatted) == value
        # At 17 significant digits, more than one final digit can round-trip to the same value.
        assert formatted == expected or len(formatted) == len(expected) >= 20


def test_labelled_lines_preserve_field_order_without_escaping(spark):
    row = ("a, b: c", None, [0.25, None, 1e-5])
    df = create_df(spark, [row], "era string, n int, v array<double>")
    fields = {
        "z.z": col("era"),
        "target": col("n"),
        "v": col("v"),
        "`a`": size("v") > 1,
    }
    expected = "z.z: a, b: c, target: null, v: [0.25, null, 1.0E-5], `a`: true"
    assert labelled_lines(df, fields).first().line == expected


@pytest.mark.parametrize(
    ("query", "records"),
    [
        (
            text.era_report_job,
            "(FROM feature_records WHERE len(features) = 50 AND list_count(features) = 50)",
        ),
        (text.format_era_report, sql.accepted_lines(sql.DATA_FILE_LINES)),
    ],
    ids=["stored records", "data files"],
)
def test_era_report_lines_match_computed_means(spark, tables, query, records):
    rows = collect_rows(query(spark, tables))
    assert [row.pop("line") for row in rows] == [
        format_report_line(row) for row in rows
    ]
    expected = run_duckdb_query(
        tables, f"SELECT era, means FROM {sql.mean_vectors(records, 'era')}"
    )
    assert_same_rows(rows, expected)


def test_era_report_files_match_returned_lines(spark, handmade_tables, tmp_path):
    records_df = read_table(spark, handmade_tables, "feature_records")
    report_df = run_era_report(records_df, str(tmp_path / "out"))
    written_lines = [
        line
        for path in list_data_files(tmp_path)
        for line in path.read_text().splitlines()
    ]
    assert sorted(written_lines) == sorted(row.line for row in report_df.collect())


def test_daily_report_files_contain_daily_means(spark, handmade_tables, tmp_path):
    output_path = str(tmp_path / "out")
    means = collect_rows(
        run_daily_report(read_table(spark, handmade_tables, "line_feed"), output_path)
    )
    expected = [
        {"window_start": row["window"]["start"], "line": format_report_line(row)}
        for row in means
    ]
    assert_same_rows(
        read_windowed(spark, output_path).select("window_start", "line"), expected
    )

    rejected_count_df = spark.read.parquet(f"{output_path}.rejected").agg(
        F.sum("copies").alias("lines")
    )
    malformed_count_sql = (
        f"SELECT count(cause) AS lines FROM {sql.parsed_lines('line_feed')}"
    )
    assert_same_rows(
        rejected_count_df, run_duckdb_query(handmade_tables, malformed_count_sql)
    )


@pytest.mark.parametrize("kind", ["tumbling", "sliding", "session"])
def test_writes_all_interval_window_types(spark, events, tmp_path, kind):
    window = {
        "tumbling": F.window("time", "1 hour"),
        "sliding": F.window("time", "1 hour", "30 minutes"),
        "session": session_window("time", "16 minutes").alias("window"),
    }[kind]
    counts_df = events.groupBy(window).count()
    write_labelled(counts_df, str(tmp_path / "out"), {"n": col("count")}, windowed=True)
    expected_df = counts_df.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "'n: ' || count AS line",
    )
    written_df = read_windowed(spark, str(tmp_path / "out"))
    assert_same_rows(written_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize(("ending", "prefix"), [("", "out"), ("/", "")])
def test_window_partition_has_one_file_per_shard(events, tmp_path, ending, prefix):
    windowed_df = events.repartition(5).withColumn("window", F.window("time", "1 day"))
    write_labelled(
        windowed_df, f"{tmp_path}/out{ending}", {"n": col("number")}, windowed=True
    )
    window_dir = (
        f"window_label={prefix}-2024-11-01 17:00:00.000-2024-11-02 17:00:00.000"
    )
    partition_dirs = sorted(
        unquote("/".join(path.parts[-3:-1])) for path in list_data_files(tmp_path)
    )
    assert partition_dirs == [f"{window_dir}/shard={shard}-of-3" for shard in range(3)]
    assert not list(tmp_path.rglob("_temporary"))


@pytest.mark.parametrize(
    "window", ["number AS other", "time AS window", "struct(time) AS window"]
)
def test_rejects_input_without_interval_windows(events, tmp_path, window):
    with pytest.raises(ValueError, match="needs a column 'window'"):
        write_windowed(events.selectExpr(window, "'x' AS line"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_duplicate_lines_are_distributed_across_shards(spark, tmp_path):
    duplicates_df = spark.range(0, 120, 1, 12).select(F.window(lit(START), "1 day"))
    write_windowed(
        duplicates_df.withColumn("line", lit("the same")), str(tmp_path / "out")
    )
    assert len(list_data_files(tmp_path)) == 3


@pytest.mark.parametrize("kind", ["plain", "session"])
def test_labelled_sink_supports_streaming_input(spark, events, tmp_path, kind):
    future_event_df = events.limit(1).withColumn("time", lit(START + timedelta(days=9)))
    events.union(future_event_df).write.parquet(str(tmp_path / "in"))
    stream_df = spark.readStream.schema(events.schema).parquet(str(tmp_path / "in"))

    def write_output(df, name):
        if kind == "session":
            window = session_window("time", "16 minutes").alias("window")
            df = df.groupBy(window, col("number") < 0).agg(
                F.sum("number").alias("number")
            )
        fields = {"n": col("number")}
        return write_labelled(
            df, f"{tmp_path}/{name}/out", fields, windowed=kind == "session"
        )

    write_output(stream_df.withWatermark("time", "1 day"), "stream").awaitTermination()
    # The last row's session is still open, so the stream has not emitted it yet.
    write_output(
        events if kind == "session" else events.union(future_event_df), "batch"
    )
    written_dfs = [
        spark.read.text(f"{tmp_path}/{name}/out").drop("shard")
        for name in ("stream", "batch")
    ]
    assert not written_dfs[0].isEmpty()
    assert_same_rows(*written_dfs)
