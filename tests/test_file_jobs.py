"""Tests for the text file jobs. The malformed lines are synthetic test data."""

import gzip

import pytest

from eralens.jobs import backfill, record_load
from eralens.jobs.era_means import run_era_means
from eralens.sources.restore import read_restored_lines, restore_text_files
from eralens.sources.tables import SCHEMAS
from eralens.sources.text import read_lines
from eralens.storage.locations import Location
from eralens.storage.store import TableStore
from tests.support import create_df, write_lines, read_output_lines


def test_glob_selects_files_by_name_and_depth(spark, tmp_path):
    for name in (
        "top_data.csv",
        "a/b/deep (2)_data.csv",
        "a/OLD_DATA.CSV",
        "a/x_data.csv.bak",
    ):
        write_lines(tmp_path / name, name)
    rows = read_lines(spark, f"{tmp_path}/**/*_data.csv").collect()
    assert sorted(row.line_text for row in rows) == [
        "a/b/deep (2)_data.csv",
        "top_data.csv",
    ]
    assert all(row.file_path == f"file:{tmp_path}/{row.line_text}" for row in rows)
    assert [
        row.line_text for row in read_lines(spark, f"{tmp_path}/*_data.csv").collect()
    ] == ["top_data.csv"]


@pytest.mark.parametrize(
    "pattern", ["*_data.csv", "**/*_data.csv", "absent/**/*", "absent.csv"]
)
def test_glob_without_matches_raises(spark, tmp_path, pattern):
    write_lines(tmp_path / "notes.txt", "words")
    with pytest.raises(FileNotFoundError):
        read_lines(spark, f"{tmp_path}/{pattern}")


def test_glob_matches_empty_file(spark, tmp_path):
    write_lines(tmp_path / "empty_data.csv")
    assert read_lines(spark, f"{tmp_path}/**/*_data.csv").count() == 0


def test_reads_gzip_file_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"a\r\nb\rc\n\nd"))
    lines = [row.line_text for row in read_lines(spark, f"{tmp_path}/*.gz").collect()]
    assert lines == ["a", "b", "c", "", "d"]


def test_restore_splits_long_file_into_ordered_chunks(spark, tmp_path):
    rows = [(n, 7, "x/a_data.csv", n, f"line {n}") for n in (5, 2, 4, 1, 3)]
    assert (
        restore_text_files(
            create_df(spark, rows, SCHEMAS["data_lines"]), str(tmp_path), 3
        )
        == 2
    )
    assert (
        tmp_path / "release_7/0/x/a_data.csv"
    ).read_text() == "line 1\nline 2\nline 3\n"
    restored = read_restored_lines(spark, str(tmp_path)).collect()
    assert sorted(restored) == [("x/a_data.csv", f"line {n}") for n in range(1, 6)]


def test_era_means_job_writes_means_and_reports_rejected_lines(spark, tmp_path):
    write_lines(
        tmp_path / "a_data.csv",
        "id,era,data_type,f,g",
        "a,e1,t,0.25,1,1",
        "",
        "b,,t,NaN,0.0005",
    )
    write_lines(
        tmp_path / "b_data.csv",
        "b,e1,t,0.75,2,",
        "c,e1,t,9,9,1.0",
        "c,e1,t,9,9,1.0",
        "d,,t,1,0",
    )
    rejected_count = run_era_means(
        spark, f"{tmp_path}/*_data.csv", f"{tmp_path}/out", width=2
    )

    assert rejected_count == 4
    assert read_output_lines(tmp_path / "out") == [",NaN,2.5E-4", "e1,0.5,1.5"]
    report = spark.read.parquet(f"{tmp_path}/out.rejected").collect()
    assert sorted((row.file_path[-10:], *row[1:]) for row in report) == [
        ("a_data.csv", "", "too_few_fields", 1, 2, "missing", None),
        (
            "a_data.csv",
            "id,era,data_type,f,g",
            "bad_feature",
            1,
            4,
            "not_a_number",
            "f",
        ),
        ("b_data.csv", "c,e1,t,9,9,1.0", "bad_target", 2, 6, "not_an_integer", "1.0"),
    ]


def test_era_means_job_rejects_empty_or_existing_output_path(spark, tmp_path):
    write_lines(tmp_path / "out/keep.txt", "earlier results")
    with pytest.raises(ValueError, match="output path is required"):
        run_era_means(spark, f"{tmp_path}/*", "")
    with pytest.raises(FileExistsError):
        run_era_means(spark, f"{tmp_path}/*", f"{tmp_path}/out")
    assert (tmp_path / "out/keep.txt").exists()


def test_backfill_resumes_without_reprocessing_finished_releases(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    write_lines(source / "release_1/a_data.csv", "a,e,t,1", "bad")
    write_lines(source / "release_2/deep/a_data.csv", "a,e,t,2")
    write_lines(source / "release_3/a_data.csv", "bad", "bad")
    write_lines(source / "release_4/notes.txt", "data follows")
    write_lines(source / "release_10/a_data.csv", "unlisted,e,t,10")
    releases = create_df(spark, zip(range(1, 6)), "release_id bigint")

    def run_job():
        return backfill.run_backfill(
            releases, str(source), output, pass_bytes=20, width=1
        )

    def interrupt_at_release_two(location, target, original_move=Location.move_to):
        if target.uri.endswith("release_id=2"):
            raise KeyboardInterrupt
        original_move(location, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", interrupt_at_release_two)
        run_job()
    assert backfill.get_finished_releases(spark, output) == {1: 1}

    write_lines(source / "release_1/a_data.csv", "a,e,t,100")
    assert run_job() == [2, 3]
    write_lines(source / "release_4/a_data.csv", "a,e,t,4")
    assert run_job() == [4]
    assert run_job() == []
    assert backfill.get_finished_releases(spark, output) == {1: 1, 2: 0, 3: 2, 4: 0}
    assert sorted(backfill.read_backfill(spark, output).collect()) == [
        (1, "e", 0, 1.0, 1),
        (2, "e", 0, 2.0, 0),
        (4, "e", 0, 4.0, 0),
    ]


def test_reloading_file_replaces_its_records_and_quarantined_lines(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))

    def load_and_get_totals(pattern):
        record_load.run_load(spark, f"{tmp_path}/{pattern}", store, width=1)
        return sorted(
            row[1:] for row in record_load.compute_control_totals(store).collect()
        )

    write_lines(tmp_path / "a.csv", "a1,e,t,1,0", "a2,e,t,Infinity", "broken a")
    write_lines(tmp_path / "b.csv", "b1,e,t,5", "b1,e,t,5", " broken b")
    assert (
        load_and_get_totals("*.csv")
        == load_and_get_totals("*.csv")
        == [(2, 0, 1, 10.0), (2, 1, 1, 1.0)]
    )

    write_lines(tmp_path / "a.csv", "a3,e,t,3")
    assert load_and_get_totals("a.csv") == [(1, 0, 0, 3.0), (2, 0, 1, 10.0)]
    records = record_load.read_loaded_records(store).collect()
    assert sorted(row.id for row in records) == ["a3", "b1", "b1"]
    assert record_load.read_quarantined_lines(store).collect() == [
        (" broken b", f"file:{tmp_path}/b.csv", "too_few_fields")
    ]

    write_lines(tmp_path / "b.csv")
    assert load_and_get_totals("b.csv") == [(1, 0, 0, 3.0)]


def test_restore_rejects_non_empty_directory(spark, tmp_path):
    write_lines(tmp_path / "keep.txt", "earlier content")
    with pytest.raises(FileExistsError):
        restore_text_files(create_df(spark, [], SCHEMAS["data_lines"]), str(tmp_path))
