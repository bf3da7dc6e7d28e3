import math

import pytest
from pyspark.errors import SparkRuntimeException

from eralens.operators.cogroup import assemble_vectors, cogroup, union_inputs
from eralens.operators.means import (
    compute_means_by_key_name,
    compute_single_feature_means,
)
from eralens.operators.parsing import parse_records
from eralens.operators.projection import pair_with_feature, select_fields
from tests.support import assert_same_rows, create_df

LINES = [
    "a,era1,train,0.25,1.0,1",
    "b,era1,live,0.75,2.0,",
    "a,era2,train,0.5,4.0,0",
    "c,era2,train,x,9.0,1",
]


@pytest.fixture
def records(spark):
    return parse_records(create_df(spark, zip(LINES), "line_text string"), width=2)


@pytest.fixture
def inputs(spark):
    schema = "key string, value double"
    return {
        "left": create_df(spark, [("a", 1.0), ("b", 4.0), ("c", 5.0)], schema),
        "right": create_df(spark, [("a", 2.0), ("a", 3.0), ("c", 6.0)], schema),
    }


@pytest.mark.parametrize(
    ("key_name", "expected"),
    [
        ("era", {"era1": [0.5, 1.5], "era2": [0.5, 4.0]}),
        ("data_type", {"train": [0.375, 2.5], "live": [0.75, 2.0]}),
        ("id", {"a": [0.375, 2.5], "b": [0.75, 2.0]}),
        ("ERA", {"a": [0.375, 2.5], "b": [0.75, 2.0]}),
    ],
)
def test_means_by_named_key(records, key_name, expected):
    means = compute_means_by_key_name(records, key_name, width=2)
    assert dict(means.select("group_key", "means").collect()) == expected


def test_non_finite_values_affect_only_their_own_feature(spark):
    rows = [
        ("e", [math.nan, math.inf, math.inf, 1e308, 1.0]),
        ("e", [1.0, -math.inf, 1.0, 1e308, 2.0]),
    ]
    means = compute_means_by_key_name(
        create_df(spark, rows, "era string, features array<double>"), "era", 5
    )
    expected = [math.nan, math.nan, math.inf, math.inf, 1.5]
    assert_same_rows(means.select("means"), [{"means": expected}])


def test_assembled_feature_means_equal_mean_vector(records):
    feature_means = [
        compute_single_feature_means(records, ["era"], index, 2) for index in range(2)
    ]
    assembled = assemble_vectors(
        union_inputs(feature_means, "group_key", "mean"), width=2, strict=True
    )
    expected = compute_means_by_key_name(records, "era", width=2).select(
        "group_key", "means"
    )
    assert dict(assembled.select("score_key", "vector").collect()) == dict(
        expected.collect()
    )


def test_cogroup_keeps_all_keys_without_duplicating_values(inputs):
    rows = cogroup(inputs, "key", "value").collect()
    values_by_key = {row.key: (row.left, sorted(row.right)) for row in rows}
    assert values_by_key == {"a": ([1], [2, 3]), "b": ([4], []), "c": ([5], [6])}


@pytest.mark.parametrize(
    ("key", "problem"), [("a", "0 empty and 1"), ("b", "1 empty and 0")]
)
def test_strict_assembly_fails_even_if_vector_column_is_pruned(inputs, key, problem):
    scores = union_inputs(list(inputs.values()), "key", "value").filter(
        f"score_key IN ('c', '{key}')"
    )
    with pytest.raises(SparkRuntimeException, match=f"key '{key}' has {problem}"):
        assemble_vectors(scores, width=2, strict=True).count()


@pytest.mark.parametrize("position", [-1, 50])
def test_out_of_range_feature_index_raises(records, position):
    with pytest.raises(IndexError):
        select_fields(records, ["id"], [position])
    with pytest.raises(IndexError):
        pair_with_feature(records, ["era"], position)
