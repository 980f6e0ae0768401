"""Split each area's history into training, validation and test periods separated by gaps."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.functions.clock import (
    EASTERN,
    MICROS_PER_HOUR,
    GridCalendar,
    timestamp_ntz_from_micros,
)
from morrowatt.operators.skew import join_lookup_table

Period = tuple[datetime, datetime]

# The 2020 lockdown in local time (bounds inclusive), when load did not follow its usual patterns.
LOCKDOWN_PERIOD: Period = (datetime(2020, 3, 15), datetime(2020, 6, 30, 23, 59, 59))

_BOUND_COLUMNS = ["time_min", "train_last", "val_last", "time_max"]


@dataclass(frozen=True)
class SplitRule:
    """Split fractions of an area's time span minus the two gaps. Missing hours count toward the span."""

    train_share: Decimal = Decimal("0.70")
    val_share: Decimal = Decimal("0.15")
    gap_hours: int = 168
    excluded: Period | None = LOCKDOWN_PERIOD

    def __post_init__(self) -> None:
        if (
            min(self.train_share, self.val_share) <= 0
            or self.train_share + self.val_share >= 1
        ):
            raise ValueError(
                "The train and val shares must be positive and leave room for test"
            )

    @property
    def gap_micros(self) -> int:
        return self.gap_hours * MICROS_PER_HOUR


DEFAULT_SPLIT_RULE = SplitRule()


def drop_period(
    df: DataFrame, period: Period | None, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Drop rows whose local time falls within `period`. Keep all rows if `period` is None."""
    return df.filter(~_in_period(period, calendar))


def with_split(
    df: DataFrame,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Label each row's `split` as train, val, test, gap, too_short or excluded.

    `df` is scanned twice, once to compute each area's bounds.
    """
    return split_by_clock(with_split_clock(df, rule, calendar), rule)


def with_split_clock(
    df: DataFrame,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Add the `clock` column used for splitting: wall-clock microseconds, null in the excluded period."""
    is_included = ~_in_period(rule.excluded, calendar)
    return df.withColumn("clock", F.when(is_included, calendar.wall_micros()))


def split_by_clock(df: DataFrame, rule: SplitRule = DEFAULT_SPLIT_RULE) -> DataFrame:
    """Replace the `clock` column with the `split` label. `df` is scanned twice."""
    return _with_split_and_bounds(df, rule).drop(*_BOUND_COLUMNS)


def summarize_split(
    df: DataFrame,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Return each area's time bounds, split cutoffs and row count per label."""
    labels = ["train", "val", "test", "gap", "excluded"]
    count_exprs = [
        F.expr(f"count_if(split = '{label}') AS rows_{label}") for label in labels
    ]
    labelled_df = _with_split_and_bounds(with_split_clock(df, rule, calendar), rule)
    summary_df = labelled_df.groupBy("load_area", *_BOUND_COLUMNS).agg(*count_exprs)
    return summary_df.withColumns(
        {name: timestamp_ntz_from_micros(name) for name in _BOUND_COLUMNS}
    ).selectExpr(
        "load_area",
        "train_last IS NULL AS too_short",
        *_BOUND_COLUMNS,
        f"{rule.gap_hours} AS gap_hours",
        *[f"rows_{label}" for label in labels],
    )


def _with_split_and_bounds(df: DataFrame, rule: SplitRule) -> DataFrame:
    """Add `split` and the area's bounds, in wall-clock microseconds."""
    label_sql = f"""CASE
        WHEN clock IS NULL THEN 'excluded'
        WHEN train_last IS NULL THEN 'too_short'
        WHEN clock <= train_last THEN 'train'
        WHEN clock > val_last + {rule.gap_micros} THEN 'test'
        WHEN clock > train_last + {rule.gap_micros} AND clock <= val_last THEN 'val'
        ELSE 'gap'
    END"""
    return (
        join_lookup_table(df, _compute_split_bounds(df, rule))
        .withColumn("split", F.expr(label_sql))
        .drop("clock")
    )


def _compute_split_bounds(df: DataFrame, rule: SplitRule) -> DataFrame:
    """Compute cutoffs in decimal arithmetic so that boundary rows are assigned deterministically."""
    time_range_df = df.groupBy("load_area").agg(
        F.expr("min(clock) AS time_min"), F.expr("max(clock) AS time_max")
    )
    span_sql = f"time_max - time_min - {2 * rule.gap_micros}"
    spans_df = time_range_df.withColumn(
        "span", F.expr(f"if({span_sql} > 0, CAST({span_sql} AS DECIMAL(20)), NULL)")
    )
    train_val_share = rule.train_share + rule.val_share
    return spans_df.selectExpr(
        "* EXCEPT (span)",
        f"time_min + bigint(floor(span * {rule.train_share})) AS train_last",
        f"time_min + {rule.gap_micros} + bigint(floor(span * {train_val_share})) AS val_last",
    )


def _in_period(period: Period | None, calendar: GridCalendar) -> Column:
    if period is None:
        return F.lit(False)
    start, end = (
        (bound - datetime(1970, 1, 1)) // timedelta(microseconds=1) for bound in period
    )
    return calendar.wall_micros().between(start, end)
