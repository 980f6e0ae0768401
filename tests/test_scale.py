"""Test behavior that only matters at scale: query plans and code paths above the size thresholds."""

import re

import pytest

from morrowatt.operators import areas, skew, versions
from morrowatt.queries import (
    audits,
    hourly,
    ingest,
    selection,
    submissions,
    submissions_sql,
)
from morrowatt.sources.inputs import Inputs
from tests.support import assert_matches_sql, session_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        hourly.point_in_time_lags,
        hourly.rolling_temperature,
        hourly.gapped_time_split,
        hourly.forward_back_fill,
        ingest.area_load_series,
        audits.suspect_readings,
    ],
)
def test_does_not_shuffle_entire_area_into_one_partition(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    area_shuffle_inputs = re.findall(
        r"hashpartitioning\(load_area#\d+, \d+\).*\n(.*)", plan
    )
    block_aggregate_pattern = r"HashAggregate\(keys=\[load_area#\d+, block#\d+L\]"
    assert all(
        re.search(block_aggregate_pattern, plan_node)
        for plan_node in area_shuffle_inputs
    )
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("sift", [areas.of_areas, areas.except_areas])
@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_area_filters_do_not_shuffle_readings_by_area(
    spark, tiny_dir, plan_of, monkeypatch, sift, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    inputs = Inputs(spark, tiny_dir)
    readings_df = inputs.load_history()
    areas_df = inputs.table("load_areas")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = sift(readings_df, areas_df)
        assert not re.search(
            r"hashpartitioning\(load_area#\d+, \d+\)", plan_of(filtered_df)
        )
    how = "left_semi" if sift is areas.of_areas else "left_anti"
    assert filtered_df.count() == readings_df.join(areas_df, "load_area", how).count()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_salted_above_broadcast_threshold(
    spark, monkeypatch, plan_of, how
):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS load_area", "id AS ts"
    )
    lookup_df = spark.range(40).selectExpr("id AS load_area", "id * 2 AS value")
    assert "Broadcast" in plan_of(skew.join_lookup_table(df, lookup_df, how=how))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 39)
    salted_df = skew.join_lookup_table(df, lookup_df, how=how)
    assert "Broadcast" not in plan_of(salted_df)
    assert set(salted_df.collect()) == set(
        df.join(lookup_df, "load_area", how).collect()
    )


def test_heavily_duplicated_hour_triggers_aqe_skew_join(spark, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "'A' AS load_area",
        "timestamp_seconds(if(id % 10 = 0, id * 3600, 0)) AS ts",
        "sqrt(id) AS mw",
        "2025 AS file_year",
        "id AS file_id",
    )
    with session_settings(spark, skew_join_conf):
        union_df = versions.union_batches(df, df.filter("id = 10"))
        assert set(union_df.toArrow()["copies"].to_pylist()) == {1, 2, 90_001}
        assert "skew=true" in plan_of(union_df)


def test_baseline_comparison_returns_only_pairs_with_baseline(spark, awkward_dir):
    baseline_filter_sql = (
        "SELECT * FROM ({}) WHERE 'oak' IN (forecaster_a, forecaster_b)"
    )
    for query, statement in (
        (submissions.compare_forecasts, submissions_sql.FORECAST_DIFFERENCES),
        (submissions.compare_submissions, submissions_sql.SUBMISSION_DIFFERENCES),
    ):
        assert_matches_sql(
            query(spark, awkward_dir, "oak"),
            baseline_filter_sql.format(statement),
            awkward_dir,
        )
