"""Test reading files that Spark's text reader cannot handle. All input lines are synthetic."""

import gzip
import io

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from eralens.plans.limits import MAX_OPENED_FILES, MAX_RANGE_BYTES
from eralens.sources.chunks import iter_line_chunks, open_line_range
from eralens.sources.listing import ListedFile
from eralens.sources.text import read_lines
from eralens.storage.task_files import tasks_can_open

BOM = "\ufeff"


def read_lines_by_ranges(data, range_size):
    file = pa.BufferReader(data)
    streams = (
        open_line_range(file, start, start + range_size)
        for start in range(0, len(data), range_size)
    )
    return [
        line
        for stream in streams
        for _, chunk in iter_line_chunks(stream)
        for line in chunk.split("\n")
    ]


@example_settings(deadline=None)
@given(st.text("aé😀\r\n", max_size=40), st.integers(1, 9))
def test_each_line_is_read_once_for_any_range_size(text, range_size):
    expected = [line.removesuffix("\n") for line in io.StringIO(text, newline=None)]
    assert read_lines_by_ranges(text.encode(), range_size) == expected


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_reads_line_longer_than_range_and_search_buffer(ending):
    for length in range(115_533, 115_539):
        data = f"{'x' * length}{ending}last".encode()
        assert read_lines_by_ranges(data, 50_000) == ["x" * length, "last"]


def test_large_file_with_bom_is_split_across_tasks(spark, settings, tmp_path):
    lines = [f"{BOM}header", *(f"line é {number}" for number in range(2000))]
    data = "\r\n".join(lines).encode()
    (tmp_path / "large.csv").write_bytes(data)
    (tmp_path / "_packed.csv.gz").write_bytes(gzip.compress(data))
    with settings(
        {MAX_RANGE_BYTES.setting: "1000", "spark.sql.leafNodeDefaultParallelism": "4"}
    ):
        lines_df = read_lines(spark, f"{tmp_path}/**/*.csv*")
        rows = lines_df.withColumn("task", spark_partition_id()).collect()
    for name, expected_task_count in (("large.csv", 4), ("_packed.csv.gz", 1)):
        file_rows = [row for row in rows if row.file_path.endswith(name)]
        assert [row.line_text for row in file_rows] == lines
        assert len({row.task for row in file_rows}) == expected_task_count


def test_driver_opens_no_files_when_file_count_exceeds_limit(
    spark, settings, tmp_path, monkeypatch
):
    contents = {
        "a.csv": f"{BOM}a",
        "b.csv": "b",
        "c (1).csv": f"{BOM}c",
        "empty.csv": "",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    monkeypatch.delattr(ListedFile, "starts_with")
    with settings({MAX_OPENED_FILES.setting: "3"}):
        rows = read_lines(spark, f"{tmp_path}/*.csv").collect()
    assert sorted(row.line_text for row in rows) == ["b", f"{BOM}a", f"{BOM}c"]


def test_empty_hidden_file_has_no_lines(spark, tmp_path):
    (tmp_path / "_data.csv").touch()
    assert read_lines(spark, f"{tmp_path}/**/*_data.csv").collect() == []


def test_tasks_cannot_open_uri_scheme_unsupported_by_arrow(tmp_path):
    (tmp_path / "a.csv").touch()
    assert tasks_can_open(f"file:{tmp_path}/a.csv")
    assert not tasks_can_open(f"unknown://host{tmp_path}/a.csv")
