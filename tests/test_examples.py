from collections import Counter
from decimal import Decimal

import pytest

from morrowatt.functions.clock import UTC
from morrowatt.operators import examples, splits
from morrowatt.operators.splits import SplitRule
from tests.support import HOUR, collect_column, make_df, utc

START = utc("2025-01-06 00:00")


def hours(spark, count):
    rows = [("A", START + h * HOUR) for h in range(count)]
    return make_df(spark, "load_area string, ts timestamp", rows)


def test_boundary_rows_belong_to_earlier_split(spark):
    labels = collect_column(
        splits.with_split(hours(spark, 1337), calendar=UTC), "split"
    )
    gap = ["gap"] * 168
    assert labels == ["train"] * 701 + gap + ["val"] * 150 + gap + ["test"] * 150


def test_series_spanning_only_two_gaps_is_too_short(spark):
    assert set(collect_column(splits.with_split(hours(spark, 337)), "split")) == {
        "too_short"
    }


def test_split_fractions_and_gap_are_configurable(spark):
    rule = SplitRule(Decimal("0.5"), Decimal("0.3"), gap_hours=0)
    split_counts = Counter(
        collect_column(splits.with_split(hours(spark, 101), rule), "split")
    )
    assert split_counts == {"train": 51, "val": 30, "test": 20}
    with pytest.raises(ValueError, match="room for test"):
        SplitRule(Decimal("0.9"), Decimal("0.1"))


def test_excluded_period_is_inclusive_and_optional(spark):
    timestamps = [
        "2020-03-15 03:00",
        "2020-03-15 04:00",
        "2020-07-01 03:00",
        "2020-07-01 04:00",
    ]
    df = make_df(spark, "ts timestamp", [(utc(ts),) for ts in timestamps])
    remaining_timestamps = collect_column(
        splits.drop_period(df, splits.LOCKDOWN_PERIOD), "ts"
    )
    assert remaining_timestamps == [utc(timestamps[0]), utc(timestamps[-1])]
    assert splits.drop_period(df, None).count() == 4


def test_builds_examples_from_available_columns_of_external_feature_table(spark):
    lag_exprs = [f"1D AS mw_lag_{h}" for h in (48, 120, 72, 192)]
    external_df = hours(spark, 400).selectExpr(
        "*", "1D AS mw", *lag_exprs, "1 AS blackFriday", "7 AS hour"
    )
    examples_df = examples.build_split_examples(external_df, calendar=UTC)
    feature_columns = [
        "mw_lag_72",
        "mw_lag_120",
        "hour",
        "dow",
        "month",
        "is_black_friday",
    ]
    assert examples_df.columns == ["load_area", "ts", "split", "mw", *feature_columns]
    assert tuple(examples_df.orderBy("ts").select(*feature_columns).first()) == (
        1,
        1,
        7,
        0,
        1,
        True,
    )


def test_rejects_table_without_usable_lag_columns(spark):
    with pytest.raises(ValueError, match="none of the lag columns"):
        examples.build_split_examples(
            hours(spark, 1).selectExpr("*", "1D AS mw", "1D AS mw_lag_48")
        )


def test_rejects_scoring_rows_spanning_two_local_dates(spark):
    examples.validate_one_day_per_area(hours(spark, 5))
    with pytest.raises(ValueError, match="'A'"):
        examples.validate_one_day_per_area(hours(spark, 6))
