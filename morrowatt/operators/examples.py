"""Convert feature rows into model inputs, consistently for training and scoring."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.columns import (
    CANDIDATE_LAGS,
    CATEGORICAL_INPUTS,
    FLAG_INPUTS,
    FLAG_ALIASES,
    HOURLY_KEY_COLUMNS,
    NUMERIC_INPUTS,
)
from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.operators.fills import fill_from_neighbours
from morrowatt.operators.splits import (
    DEFAULT_SPLIT_RULE,
    SplitRule,
    split_by_clock,
    with_split_clock,
    with_split,
)
from morrowatt.sources.scratch import materialize

# Maximum number of invalid areas listed in an error message.
MAX_AREAS_IN_ERROR = 20


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that exist in `df`, in the order given."""
    available = set(df.columns)
    return [name for name in names if name in available]


def get_candidate_lags(df: DataFrame) -> list[str]:
    """Return the candidate lag columns in `df`: load, then temperature, by ascending lag."""
    lag_columns = get_existing_columns(df, CANDIDATE_LAGS)
    if not lag_columns:
        raise ValueError(
            f"The table has none of the lag columns {', '.join(CANDIDATE_LAGS)}"
        )
    return lag_columns


def with_categorical_inputs(
    df: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Add `hour`, `dow` and `month` if missing, and cast the flag columns to boolean."""
    existing = set(df.columns)
    df = df.withColumnsRenamed(
        {old: new for old, new in FLAG_ALIASES.items() if new not in existing}
    )
    derived = {
        "hour": calendar.hour(),
        "dow": (
            F.expr("int(dayofweek)")
            if "dayofweek" in existing
            else F.weekday(calendar.date())
        ),
        "month": F.month(calendar.date()),
    }
    missing = {name: column for name, column in derived.items() if name not in existing}
    flags = {
        name: F.expr(f"boolean({name})")
        for name in get_existing_columns(df, FLAG_INPUTS)
    }
    return df.withColumns(missing | flags)


def select_model_columns(
    features: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Select the key columns, the `mw` label and the model inputs present in the feature table."""
    get_candidate_lags(features)
    prepared = with_categorical_inputs(features, calendar)
    input_columns = get_existing_columns(
        prepared, [*NUMERIC_INPUTS, *CATEGORICAL_INPUTS]
    )
    return prepared.selectExpr(*HOURLY_KEY_COLUMNS, "mw", *input_columns)


def build_split_examples(
    features: DataFrame,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Return the model columns and `split` of every feature row. Scans `features` twice."""
    examples = with_split(select_model_columns(features, calendar), rule, calendar)
    return examples.selectExpr(
        *HOURLY_KEY_COLUMNS, "split", "* EXCEPT (load_area, ts, split)"
    )


def materialize_examples(
    features: DataFrame,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Materialize the `build_split_examples` rows with no nulls or NaNs. Scans `features` once."""
    model_rows = select_model_columns(features, calendar)
    all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in model_rows.columns)
    float_columns = [
        name for name, dtype in model_rows.dtypes if dtype in ("float", "double")
    ]
    is_complete = all_non_null + "".join(
        f" AND NOT isnan({name})" for name in float_columns
    )
    with_clock = with_split_clock(
        model_rows.withColumn("complete", F.expr(is_complete)), rule, calendar
    )
    examples = split_by_clock(materialize(with_clock), rule).filter("complete")
    return examples.selectExpr(
        *HOURLY_KEY_COLUMNS, "split", "* EXCEPT (load_area, ts, split, complete)"
    )


def build_scoring_examples(
    features: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Build model inputs, imputing nulls from the same area and day and falling back to 0."""
    prepared = with_categorical_inputs(features, calendar).withColumn(
        "local_date", calendar.date()
    )
    numeric_columns = get_existing_columns(prepared, NUMERIC_INPUTS)
    imputed = fill_from_neighbours(prepared, numeric_columns).fillna(
        0.0, subset=numeric_columns
    )
    return imputed.selectExpr(
        *HOURLY_KEY_COLUMNS,
        *numeric_columns,
        *get_existing_columns(prepared, CATEGORICAL_INPUTS),
    )


def validate_one_day_per_area(df: DataFrame, calendar: GridCalendar = EASTERN) -> None:
    """Raise `ValueError` if any area's scoring rows span more than one local date."""
    with_date = df.withColumn("local_date", calendar.date())
    batches = with_date.groupBy("load_area").agg(
        F.expr("min(local_date) < max(local_date) AS mixed")
    )
    if (
        invalid_batches := batches.filter("mixed")
        .orderBy("load_area")
        .take(MAX_AREAS_IN_ERROR)
    ):
        areas = [row.load_area for row in invalid_batches]
        raise ValueError(
            f"The scoring rows of these areas span several local dates: {areas}"
        )
