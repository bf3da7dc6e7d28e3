"""Compare the archive jobs with reading the zip files directly. Corrupt archives are synthetic."""

import hashlib
import io
import re
import zipfile
from datetime import timedelta

import pytest

from eralens.jobs.archive_means import run_archive_means
from eralens.jobs.unpack import run_unpack
from eralens.queries import archives, streams
from eralens.queries import sql_parts as sql
from eralens.sources.archives import read_archive_lines
from eralens.sources.chunks import CHUNK_CHARACTERS
from eralens.sources.tables import SCHEMAS
from tests.handmade import START, write_empty_tables, write_table, build_zip
from tests.support import (
    assert_same_rows,
    create_df,
    group_rows,
    write_lines,
    run_duckdb_query,
    read_output_lines,
)


def read_archive_members(content):
    """Return an archive's member contents by name, or None if the archive is invalid."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        members = {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None
    has_path_traversal = any(
        name.startswith("/") or ".." in name.split("/") for name in members
    )
    return (
        None
        if has_path_traversal or len(members) < len(archive.namelist())
        else members
    )


def extract_data_members(fetch):
    return {
        name: re.findall(
            r"([^\r\n]*)(?:\r\n|\r|\n)|([^\r\n]+)\Z", body.decode(errors="replace")
        )
        for name, body in (fetch["members"] or {}).items()
        if re.search(r"(\A|/)(?!example)[^/]*_data\.csv\Z", name)
    }


def extract_archive_lines(fetch):
    return [
        dict(
            archive_id=fetch["archive_id"],
            member=name,
            line_no=n,
            line_text="".join(line),
        )
        for name, lines in extract_data_members(fetch).items()
        for n, line in enumerate(lines, 1)
    ]


def chosen(fetches):
    valid_fetches = [fetch for fetch in fetches if fetch["members"] is not None]
    sorted_fetches = sorted(
        valid_fetches, key=lambda fetch: (fetch["fetched_at"], fetch["archive_id"])
    )
    return {fetch["archive_path"]: fetch for fetch in sorted_fetches}.values()


def write_archives_as_line_tables(fetches, output_dir):
    """Write tables with the archives' lines as `data_lines`, using `archive_id` as `line_id`."""
    write_empty_tables(output_dir)
    rows = [
        (fetch["archive_id"], fetch["release_id"], *list(line.values())[1:])
        for fetch in fetches
        for line in extract_archive_lines(fetch)
    ]
    write_table(output_dir / "data_lines.parquet", "data_lines", rows)
    return output_dir


@pytest.fixture
def fetches(tables):
    rows = run_duckdb_query(tables, "FROM dataset_archives")
    return [{**row, "members": read_archive_members(row["zip_bytes"])} for row in rows]


def test_scan(spark, tables, fetches):
    expected = [line for fetch in fetches for line in extract_archive_lines(fetch)]
    assert_same_rows(archives.archive_scan(spark, tables), expected)


def test_unpacked_files(spark, tables, fetches):
    expected = [
        {
            "archive_path": fetch["archive_path"],
            "member": name,
            "archive_id": fetch["archive_id"],
            "byte_count": len(body),
            "sha256": hashlib.sha256(body).hexdigest(),
        }
        for fetch in chosen(fetches)
        for name, body in fetch["members"].items()
        if not re.search(r"(\A|/)(example[^/]*)?\Z", name)
    ]
    assert_same_rows(archives.archive_unpack_job(spark, tables), expected)


def test_archive_means_match_means_of_extracted_files(spark, tables, fetches, tmp_path):
    means_sql = sql.mean_rows(sql.accepted_lines("data_lines"), "release_id, era")
    expected = run_duckdb_query(
        write_archives_as_line_tables(chosen(fetches), tmp_path),
        f"SELECT * EXCLUDE (record_count) FROM {means_sql}",
    )
    assert_same_rows(archives.archive_era_means_job(spark, tables), expected)


def test_streaming_ingest(spark, tables, fetches, tmp_path):
    statement = (
        f"SELECT line_id, cause IS NULL AS parses FROM {sql.parsed_lines('data_lines')}"
    )
    lines = group_rows(
        run_duckdb_query(write_archives_as_line_tables(fetches, tmp_path), statement),
        "line_id",
        "parses",
    )
    expected = [
        {
            "archive_id": fetch["archive_id"],
            "status": "damaged" if fetch["members"] is None else "loaded",
            "member_count": len(extract_data_members(fetch)),
            "record_count": len(lines.get((fetch["archive_id"], True), [])),
            "parse_errors": len(lines.get((fetch["archive_id"], False), [])),
        }
        for fetch in fetches
    ]
    assert_same_rows(streams.stream_archive_ingest(spark, tables), expected)


def test_release_audit(spark, tables, fetches):
    releases = run_duckdb_query(tables, "FROM dataset_releases")
    publish_times = {row["release_id"]: row["published_at"] for row in releases}
    fetches_by_release = group_rows(fetches, "release_id")

    def build_audit_row(release_id):
        release_fetches = fetches_by_release.get(release_id, [])
        valid_fetches = [
            fetch for fetch in release_fetches if fetch["members"] is not None
        ]
        first_valid_at = min(
            (fetch["fetched_at"] for fetch in valid_fetches), default=None
        )
        delay = (
            first_valid_at - publish_times[release_id]
            if first_valid_at and release_id in publish_times
            else None
        )
        return {
            "release_id": release_id,
            "fetch_count": len(release_fetches),
            "damaged_count": len(release_fetches) - len(valid_fetches),
            "content_count": len(group_rows(valid_fetches, "zip_bytes")),
            "lost_path_count": len(
                group_rows(release_fetches, "archive_path").keys()
                - group_rows(valid_fetches, "archive_path").keys()
            ),
            "first_sound_at": first_valid_at,
            "wait_seconds": None if delay is None else int(delay.total_seconds()),
        }

    expected = map(build_audit_row, publish_times.keys() | fetches_by_release.keys())
    assert_same_rows(archives.release_archive_audit(spark, tables), expected)


def test_unpack_rerun_keeps_only_latest_valid_fetch(spark, tmp_path):
    old_fetch = (
        1,
        1,
        "sets/a.zip",
        START,
        build_zip([("stale.txt", "old"), ("a_data.csv", "old")]),
    )
    new_fetch = (
        2,
        1,
        "sets/a.zip",
        START + timedelta(1),
        build_zip([("a_data.csv", "new")]),
    )
    corrupt_fetch = (3, 1, "sets/a.zip", START + timedelta(2), new_fetch[4][:-5])
    archive_dir = tmp_path / "current/sets%2Fa.zip"

    def unpack(*rows):
        result_df = run_unpack(
            create_df(spark, rows, SCHEMAS["dataset_archives"]), str(tmp_path)
        )
        members = (path for path in archive_dir.iterdir() if path.name != "_FETCH")
        return result_df.first().changed, {
            path.name: path.read_text() for path in members
        }

    assert unpack(old_fetch) == (True, {"stale.txt": "old", "a_data.csv": "old"})
    assert unpack(old_fetch, new_fetch, corrupt_fetch) == (True, {"a_data.csv": "new"})
    assert (
        unpack(old_fetch, new_fetch, corrupt_fetch)
        == unpack(old_fetch)
        == (False, {"a_data.csv": "new"})
    )
    reports = spark.read.parquet(str(tmp_path / "damaged")).collect()
    assert {row.archive_id for row in reports} == {3}

    # Simulate a crash mid-swap: the old directory was moved out but the new one is not in place.
    archive_dir.rename(tmp_path / "replaced/interrupted")
    write_lines(tmp_path / "staging/interrupted/a_data.csv", "ne")
    assert unpack(old_fetch, new_fetch) == (True, {"a_data.csv": "new"})
    assert list((tmp_path / "current").iterdir()) == [archive_dir]


def test_means_job_reports_corrupt_archives_and_rejected_lines(spark, tmp_path):
    (tmp_path / "1.zip").write_bytes(
        build_zip([("a_data.csv", "a,e,t,1\nbroken\na,e,t,2")])
    )
    (tmp_path / "2.zip").write_bytes(b"an error page")
    (tmp_path / "3.zip").write_bytes(b"")
    rows = [
        (archive_id, 5, "a.zip", START + timedelta(archive_id))
        for archive_id in range(1, 5)
    ]
    fetch_log_df = create_df(spark, rows, SCHEMAS["dataset_archives"]).drop("zip_bytes")

    assert (
        run_archive_means(fetch_log_df, str(tmp_path), f"{tmp_path}/out", width=1) == 1
    )
    assert read_output_lines(tmp_path / "out/means/release_id=5") == ["e,1.5"]
    corrupt_rows = spark.read.parquet(f"{tmp_path}/out/damaged").collect()
    assert sorted(row.archive_id for row in corrupt_rows) == [2, 3, 4]
    assert spark.read.parquet(f"{tmp_path}/out/rejected").collect() == [
        (1, "a_data.csv", 2, "broken", "too_few_fields", 1, 2, "missing", None)
    ]


def test_duplicate_unpack_tasks_leave_one_complete_directory(spark, tmp_path):
    fetch = (1, 1, "a.zip", START, build_zip([("deep/a_data.csv", "a,e,t,1")]))
    duplicates_df = create_df(spark, [fetch] * 4, SCHEMAS["dataset_archives"])
    run_unpack(duplicates_df, str(tmp_path))
    files = sorted(
        path.name for path in (tmp_path / "current").rglob("*") if path.is_file()
    )
    assert files == ["_FETCH", "a_data.csv"]
    assert not list((tmp_path / "staging").iterdir())


def test_line_endings_and_multibyte_characters_at_chunk_boundaries(spark):
    first_lines = {
        f"{offset}_data.csv": "x" * (CHUNK_CHARACTERS - offset) + "é"
        for offset in range(5)
    }
    content = build_zip(
        [(name, f"{first_line}\r\n\rlast") for name, first_line in first_lines.items()]
    )
    fetch_df = create_df(
        spark, [(1, 1, "a.zip", START, content)], SCHEMAS["dataset_archives"]
    )
    expected = [
        (1, name, line_no, line)
        for name, first_line in first_lines.items()
        for line_no, line in enumerate([first_line, "", "last"], 1)
    ]
    assert sorted(read_archive_lines(fetch_df).collect()) == expected
