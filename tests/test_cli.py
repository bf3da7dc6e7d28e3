"""Tests for the command-line interface. The malformed input line is synthetic."""

import pytest

from eralens.cli import main
from eralens.storage.store import TableStore
from tests.handmade import build_zip
from tests.support import write_lines, read_output_lines

pytestmark = pytest.mark.usefixtures("spark")


def test_era_means_job(tmp_path, capsys):
    write_lines(tmp_path / "a_data.csv", "a,e1,train,1", "b,e2,train,2", "broken")
    options = f"--input {tmp_path}/*_data.csv --output {tmp_path}/out --features 1 --key data_type"
    main(["era-means", *options.split()])
    assert capsys.readouterr().out == "parse errors: 1\n"
    assert read_output_lines(tmp_path / "out") == ["train,1.5"]


def test_files_that_spark_would_skip_or_alter_are_read_unchanged(tmp_path):
    names = [
        "_data.csv",
        ".d_data.csv",
        "_old/x_data.csv",
        "10:30_data.csv",
        "plain [1]_data.csv",
    ]
    ids = {name: name for name in names} | {"marked_data.csv": "\N{BOM}first"}
    for name, record_id in ids.items():
        write_lines(tmp_path / "in" / name, f"{record_id},e,t,1")
    options = ["--input", f"{tmp_path}/in/**/*_data.csv", "--features", "1", "--output"]
    main(["era-means", "--key", "id", *options, f"{tmp_path}/out"])
    assert read_output_lines(tmp_path / "out") == sorted(
        f"{record_id},1.0" for record_id in ids.values()
    )
    with pytest.raises(SystemExit, match="rename these files.*_old/x_data.csv"):
        main(["stream-era-means", *options, f"{tmp_path}/stream"])
    with pytest.raises(SystemExit, match="10:30_data.csv"):
        main(
            [
                "era-means",
                "--input",
                f"{tmp_path}/in/*.csv",
                "--output",
                f"{tmp_path}/flat",
            ]
        )


def test_unpack_reports_empty_files_and_avoids_name_collisions(spark, tmp_path):
    for subdir in ("r1", "r 2"):
        write_lines(tmp_path / "in" / subdir / "empty.zip")
        (tmp_path / "in" / subdir / "set.zip").write_bytes(
            build_zip([("a_data.csv", subdir)])
        )
    main(["unpack", "--input", f"{tmp_path}/in/*/*.zip", "--output", f"{tmp_path}/out"])
    for subdir in ("r1", "r 2"):
        assert (
            tmp_path / f"out/current/{subdir}%2Fset.zip/a_data.csv"
        ).read_text() == subdir
    corrupt_rows = spark.read.parquet(f"{tmp_path}/out/damaged").collect()
    assert sorted(row.archive_path for row in corrupt_rows) == [
        "r 2/empty.zip",
        "r1/empty.zip",
    ]


def test_output_path_is_required(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["era-means", "--input", "anything"])
    assert "required: --output" in capsys.readouterr().err


def test_unmatched_glob_exits_with_clear_error(tmp_path):
    with pytest.raises(SystemExit, match="no file matches"):
        main(
            ["era-means", "--input", f"{tmp_path}/*.csv", "--output", f"{tmp_path}/out"]
        )


def test_era_means_job_reads_unpacked_archives(tmp_path):
    members = [("a_data.csv", "a,e,t,1"), ("example_data.csv", "a,e,t,100")]
    (tmp_path / "set 1.zip").write_bytes(build_zip(members))
    main(["unpack", "--input", f"{tmp_path}/*.zip", "--output", f"{tmp_path}/sets"])
    assert (tmp_path / "sets/current/set 1.zip/a_data.csv").exists()
    pattern = f"{tmp_path}/sets/current/**/*_data.csv"
    main(
        [
            "era-means",
            "--input",
            pattern,
            "--output",
            f"{tmp_path}/out",
            "--features",
            "1",
        ]
    )
    assert read_output_lines(tmp_path / "out") == ["e,1.0"]


def test_builtin_query_writes_parquet(spark, handmade_tables, tmp_path):
    main(
        [
            "query",
            "window_labels",
            "--input",
            handmade_tables,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").filter("label_shared").count() == 4


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("merge --input {records}", "latest_records"),
        ("refresh --input {records}", "era_means"),
        ("history --input {records} --releases {releases}", "record_history"),
        ("stream-error-rate --input {feed}", "hourly_parse_errors"),
        ("stream-drift --input {feed} --baseline {records}", "daily_drift"),
        ("era-report --input {records}", None),
        ("stream-windows --input {feed} --fields id features --shards 1", None),
    ],
)
def test_jobs_on_tables(spark, handmade_tables, tmp_path, command, table):
    names = {
        "records": "feature_records",
        "releases": "dataset_releases",
        "feed": "line_feed",
    }
    paths = {
        alias: f"{handmade_tables}/{name}.parquet" for alias, name in names.items()
    }
    main([*command.format(**paths).split(), "--output", f"{tmp_path}/out"])
    if table:
        assert not TableStore(spark, f"{tmp_path}/out").read(table).isEmpty()
    else:
        assert read_output_lines(tmp_path / "out")
