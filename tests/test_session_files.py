"""Tests for session report output files. All messages are synthetic test data."""

from datetime import timedelta
from urllib.parse import unquote

import pytest

from eralens.sinks import keyed_files
from eralens.sources.tables import stream_files
from eralens.streaming import reports
from eralens.streaming.runner import await_termination
from tests.handmade import START, write_table


@pytest.fixture
def output(tmp_path):
    return tmp_path / "my_reports 5%"


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a helper to write (sender, minute, era) messages, run the job and read its reports."""

    def run_job(name, messages, **layout_options):
        rows = [
            (
                index,
                sender,
                START + timedelta(minutes=minute),
                START,
                f"a,{era},t,{minute}",
            )
            for index, (sender, minute, era) in enumerate(messages)
        ]
        write_table(tmp_path / f"{name}.parquet", "line_feed", rows)
        feed = stream_files(spark, f"{tmp_path}/*.parquet", "line_feed")
        await_termination(
            reports.write_session_reports(feed, str(output), width=1, **layout_options)
        )
        return reports.read_session_reports(spark, str(output))

    return run_job


def collect_means(report):
    return sorted((row.sender_id, row.era, *row.means) for row in report.collect())


def test_writes_one_file_per_session_with_bounded_directory_count(
    deliver, output, monkeypatch
):
    monkeypatch.setattr(keyed_files, "_GROUPS", 4)
    senders = range(-20, 20)
    report = deliver("all", [(sender, 0, era) for sender in senders for era in "xy"])
    entries = list(output.rglob("*"))
    files = [entry for entry in entries if entry.is_file()]
    assert (len(files), len(entries) - len(files)) == (40, 1 + 4)
    assert report.inputFiles() == [], "only tasks may list the files"

    label = report.first().window_label
    assert label.startswith("my_reports 5%-")
    for file in files:
        assert unquote(file.name).endswith(f"_{label}_0-of-1.txt")
        lines = sorted(file.read_text().splitlines())
        assert lines == [f"era: {era}, mean_factor_scores: [0.0]" for era in "xy"]

    # Simulate a partially written temporary file left by a failed task.
    files[0].with_name(".draft-0").write_text("era: x, mean_fac")
    assert collect_means(report) == [
        (sender, era, 0) for sender in senders for era in "xy"
    ]


@pytest.mark.parametrize("can_open", [True, False])
def test_session_merge_replaces_all_shards_in_original_layout(
    deliver, output, monkeypatch, can_open
):
    eras = "abcdef"
    monkeypatch.setattr(reports, "tasks_can_open", lambda uri: can_open)
    early = [
        (sender, minute, era)
        for sender in (1, 11)
        for minute in (0, 40)
        for era in eras
    ]
    deliver("early", early, shards=3)
    monkeypatch.undo()
    report = deliver("late", [(1, 20, "a")])

    unchanged_means = [(11, era, minute) for era in eras for minute in (0, 40)]
    assert collect_means(report) == [(1, era, 20) for era in eras] + unchanged_means
    assert any(output.glob("batch=1/group=*")) == can_open
