"""Test the skew-handling operators against plain Python reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from flawtrail.operators import skew
from tests.compare import sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    keys = rng.choices(["hot", "cold", None], [6, 1, 1], k=400)
    return [
        (key, position, rng.choice([None, -2, 1, 7, position]))
        for position, key in enumerate(keys, start=-50)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "key string, position long, value long")


def test_first_per_key_supports_nulls_last(frame, rows):
    result_df = skew.first_per_key(
        frame, ["key"], [*skew.nulls_last("value"), "position"], size=F.count("*")
    )
    groups = [[row for row in rows if row[0] == key] for key in ("hot", "cold", None)]
    expected = [
        (*min(group, key=lambda row: (row[2] is None, row[2], row[1])), len(group))
        for group in groups
    ]
    assert collect_sorted_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize(("fold", "plain_fold"), [(F.sum, sum), (F.max, max)])
def test_running_aggregate_accumulates_across_buckets(
    frame, rows, fold, plain_fold, include_current
):
    result_df = skew.with_running_aggregate(
        frame,
        "so_far",
        fold,
        F.col("value"),
        keys=["key"],
        order=["position"],
        bucket=F.expr("position div 16"),
        include_current=include_current,
    )

    def compute_running_aggregate(key, position):
        values = [
            v
            for k, p, v in rows
            if k == key and p < position + include_current and v is not None
        ]
        return plain_fold(values) if values else None

    assert collect_sorted_rows(result_df) == sort_rows(
        (*row, compute_running_aggregate(*row[:2])) for row in rows
    )


def test_row_numbers_are_consecutive_across_partitions(frame, rows, settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, row_count = skew.number_rows(frame, ["position"], "number")
        numbered_by_key_df = skew.number_rows_per_group(
            frame, ["key"], ["position"], "number"
        )
    assert len(numbered_df.inputFiles()) == 8
    assert row_count == len(rows)
    assert collect_sorted_rows(numbered_df, "number", "position") == [
        (i, row[1]) for i, row in enumerate(rows)
    ]
    hot_key_positions = [position for key, position, _ in rows if key == "hot"]
    assert collect_sorted_rows(
        numbered_by_key_df.filter("key = 'hot'"), "number", "position"
    ) == list(enumerate(hot_key_positions))


def test_skew_join_is_null_safe(frame, rows):
    assert skew.join_skewed(
        frame, frame.groupBy("key").count(), ["key"]
    ).count() == len(rows)


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark, settings):
    ids_df = spark.range(0, 200_000, numPartitions=8)
    facts_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "md5(string(id)) AS load"
    )
    counts_df = facts_df.groupBy("key").count()

    def get_final_plan(joined_df) -> str:
        summary_df = joined_df.groupBy("key").agg(F.max("load"), F.max("count"))
        summary_df.collect()
        return summary_df._jdf.queryExecution().executedPlan().toString()

    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(large_scale_conf):
        assert "skew=true" not in get_final_plan(facts_df.join(counts_df, "key"))
        assert "skew=true" in get_final_plan(
            skew.join_skewed(facts_df, counts_df, ["key"])
        )
