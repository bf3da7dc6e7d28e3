"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import greatest, lit

from eralens.jobs import summary
from eralens.jobs.era_means import run_era_means
from eralens.operators.parsing import parse_lines
from eralens.operators.sampling import sample_eras
from eralens.plans import matrices
from eralens.plans.joins import prepare_lookup
from eralens.plans.limits import MAX_BROADCAST_BYTES
from eralens.plans.workspace import create_scratch_dir, get_shared_dir, written
from eralens.queries import cogroups, fields, means, statistics
from eralens.queries.inputs import load_era_records
from eralens.storage.locations import Location
from tests.support import create_df, physical_plan, write_lines

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.maxMetadataStringLength": 1000,
}
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def plan_of(spark, settings, sample_tables):
    def get_plan(query):
        with settings(STATIC_PLAN_CONF):
            return physical_plan(query(spark, sample_tables))

    return get_plan


def test_era_means_scan_split_and_shuffle_once_with_whole_stage_codegen(plan_of):
    plan = plan_of(means.feature_means_by_key)
    assert [plan.count(token) for token in ("FileScan", "split(", "Exchange")] == [
        1,
        1,
        1,
    ]
    before_shuffle = plan.partition("Exchange")[2]
    assert re.findall(r"\+- (\w+)", before_shuffle) == [
        "FileScan"
    ], "all else must be starred"
    assert "partial_sum" in plan
    assert "StringEndsWith(file_path,_data.csv)" in plan
    assert "ReadSchema: struct<file_path:string,line_text:string>" in plan


def test_era_means_job_scans_and_shuffles_input_once(
    spark, settings, tmp_path, monkeypatch
):
    plans = []

    def capture_plan_and_write(df, partition_by, original_write=summary.written):
        plans.append(physical_plan(df))
        materialized_df = original_write(df, partition_by)
        # Delete the input so that any later scan fails.
        (tmp_path / "a_data.csv").unlink()
        return materialized_df

    monkeypatch.setattr(summary, "written", capture_plan_and_write)
    write_lines(tmp_path / "a_data.csv", "a,e,t" + ",1" * 50, "short")
    with settings(STATIC_PLAN_CONF):
        assert run_era_means(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out") == 1
    (plan,) = plans
    tokens = ("FileScan", "split(", "Exchange", "Join", "Python", "Arrow")
    assert [plan.count(token) for token in tokens] == [1, 1, 1, 0, 0, 0]


def test_reading_means_prunes_quarantine_partition(spark):
    lines = create_df(
        spark, [("a,e,t,1",), ("b,e,t,2",), ("short",)], "line_text string"
    )
    result = summary.summarize_lines(parse_lines(lines, 1), ["era"], [], 1)
    (quarantine_uri,) = [
        uri for uri in result.rejected.inputFiles() if "quarantine" in uri
    ]
    # Deliberately corrupt the file so that any attempt to read it fails.
    Path(quarantine_uri.removeprefix("file://")).write_bytes(b"not Parquet")
    assert result.means.collect() == [("e", 2, [1.5])]


def test_sampling_does_not_shuffle_records(plan_of):
    plan = plan_of(lambda spark, tables: sample_eras(load_era_records(spark, tables)))
    assert "Exchange hashpartitioning" not in plan


def test_select_key_prunes_features_column(plan_of):
    assert "features" not in plan_of(fields.select_key).partition("ReadSchema")[2]


@pytest.mark.parametrize("query", [cogroups.cogroup_by_key, cogroups.cogroup_to_vector])
def test_cogroup_plan_has_no_join(plan_of, query):
    assert "Join" not in plan_of(query)


def test_centering_uses_broadcast_join_without_shuffle(plan_of):
    plan = plan_of(statistics.era_centered_features)
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_outlier_query_applies_window_group_limit_before_shuffle(plan_of):
    plan = plan_of(statistics.era_outlier_records)
    before_shuffle = plan.partition("Exchange hashpartitioning")[2]
    assert "WindowGroupLimit" in before_shuffle


def test_oversized_lookup_uses_skew_join_instead_of_broadcast(spark, settings):
    facts = spark.range(0, 60_000, 1, 6).select(
        greatest("id", lit(59_000)).alias("key"), "id"
    )
    small_thresholds = {
        MAX_BROADCAST_BYTES.setting: 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(small_thresholds):
        joined = facts.join(
            prepare_lookup(spark.range(59_000, 60_000).toDF("key")), "key"
        )
        assert len(joined.collect()) == 60_000
    assert "SortMergeJoin(skew=true)" in physical_plan(joined)


def test_partial_sums_are_merged_on_executors_when_tasks_exceed_fan_in(
    spark, monkeypatch
):
    monkeypatch.setattr(matrices, "_FAN_IN", 2)
    df = spark.range(0, 100, 1, 7).selectExpr("array(1D, id) AS vector")
    with matrices.repeated_sums(df, "vector", 2) as aggregate:
        np.testing.assert_array_equal(
            aggregate(lambda block: block.sum(axis=0)), [100, 4950]
        )


def test_large_partition_is_processed_in_bounded_arrow_batches(spark, monkeypatch):
    sizes = []

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def capture_sizes_and_sum(blocks, kernel, original_sum=matrices._sum_per_task):
        sizes.extend(
            row.size
            for row in blocks.mapInArrow(get_batch_sizes, "size long").collect()
        )
        return original_sum(blocks, kernel)

    monkeypatch.setattr(matrices, "_sum_per_task", capture_sizes_and_sum)
    df = spark.range(0, 100_000, 1, 1).selectExpr("array_repeat(1D, 50) AS vector")
    with matrices.repeated_sums(df, "vector", 50) as aggregate:
        np.testing.assert_array_equal(
            aggregate(lambda block: block.sum(axis=0)), [100_000] * 50
        )
    assert max(sizes) < 8 << 20 < sum(sizes)


@pytest.mark.parametrize("own", [{}, {BATCH_BYTES_KEY: "1000"}])
def test_cached_blocks_restores_session_batch_size_on_error(spark, settings, own):
    df = spark.range(3).selectExpr("array(double(id)) AS vector")
    with settings(own):
        original_batch_bytes = spark.conf.get(BATCH_BYTES_KEY, None)
        with pytest.raises(ArithmeticError), matrices.cached_blocks(df, [], "vector"):
            raise ArithmeticError
        assert spark.conf.get(BATCH_BYTES_KEY, None) == original_batch_bytes


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first != second
    assert first.startswith(Location(spark, get_shared_dir(spark)).uri + "/")


def test_loop_state_does_not_inflate_size_estimate(spark):
    state = spark.range(0, 3, 1, 1)
    for _ in range(4):
        state = written(state.join(state, "id"))
    assert state._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10_000


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_must_be_configured_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
