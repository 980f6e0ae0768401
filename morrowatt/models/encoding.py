"""One-hot encoding with categories learned per area.

An encoder is a row of `numeric_inputs`, `categorical_inputs`, the `levels` seen in each categorical
input, and `feature_names`: the numeric features, then one `column=value` indicator per level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.columns import (
    CALENDAR_INPUTS,
    CATEGORICAL_INPUTS,
    NUMERIC_INPUTS,
    WEATHER_INPUTS,
)
from morrowatt.operators.examples import get_existing_columns
from morrowatt.operators.skew import join_lookup_table

ENCODER_SCHEMA = (
    "load_area string, numeric_inputs array<string>, categorical_inputs array<string>,"
    " levels array<array<int>>, feature_names array<string>"
)
VECTOR_SCHEMA = (
    "vector array<double>, one_positions array<int>, one_names array<string>"
)

_MAX_LEVELS = 32


def string_array_sql(names: list[str]) -> str:
    """Return SQL for an array literal of column names."""
    return f"CAST(array({', '.join(map(repr, names))}) AS ARRAY<STRING>)"


def indicator_name_sql(column_sql: str, level_sql: str) -> str:
    """SQL for names such as `hour=7` and `is_holiday=False`."""
    is_calendar_sql = (
        f"array_contains({string_array_sql(CALENDAR_INPUTS)}, {column_sql})"
    )
    value_sql = f"if({is_calendar_sql}, string(int({level_sql})), if({level_sql} = 0, 'False', 'True'))"
    return f"{column_sql} || '=' || {value_sql}"


def fit_encoders(df: DataFrame, selection_df: DataFrame | None = None) -> DataFrame:
    """Fit one encoder per area. If given, `selection_df` filters the areas and supplies their lags."""
    categorical_cols = get_existing_columns(df, CATEGORICAL_INPUTS)
    # All levels are below 32, so the observed levels fit in a single integer bitmask.
    masks_sql = ", ".join(
        f"bit_or(shiftleft(1, int({name})))" for name in categorical_cols
    )
    masks_df = df.groupBy("load_area").agg(F.expr(f"array({masks_sql}) AS masks"))
    levels_sql = "transform(masks, mask -> filter(sequence(0, 31), level -> getbit(mask, level) = 1))"
    numeric_sql = string_array_sql(get_existing_columns(df, NUMERIC_INPUTS))
    if selection_df is not None:
        masks_df = masks_df.join(selection_df, "load_area")
        numeric_sql = f"{string_array_sql(get_existing_columns(df, WEATHER_INPUTS))} || selected_lags"
    indicators_sql = f"(name, seen) -> transform(seen, level -> {indicator_name_sql('name', 'level')})"
    names_sql = f"numeric_inputs || flatten(zip_with(categorical_inputs, levels, {indicators_sql}))"
    return masks_df.selectExpr(
        "load_area",
        f"{numeric_sql} AS numeric_inputs",
        f"{string_array_sql(categorical_cols)} AS categorical_inputs",
        f"{levels_sql} AS levels",
    ).withColumn("feature_names", F.expr(names_sql))


def with_inputs(
    df: DataFrame, encoders_df: DataFrame, num_areas: int | None = None
) -> DataFrame:
    """Add `inputs`: the values of the columns listed in the area's encoder, categorical ones last.

    This is the compact form of the encoded vector. Rows of areas without an encoder are dropped.
    `num_areas` is the number of encoders, if known.
    """
    input_cols = get_existing_columns(df, [*NUMERIC_INPUTS, *CATEGORICAL_INPUTS])
    column_index_sql = f"""name -> int(coalesce(
        nullif(array_position({string_array_sql(input_cols)}, name), 0),
        raise_error('The model of ' || load_area || ' needs the column ' || name)
    )) - 1"""
    # Unroll by position because Spark interprets lambdas instead of generating code for them. One
    # scalar index per position keeps the generated method short enough for the JIT compiler.
    positions = range(len(input_cols))
    slots_df = encoders_df.selectExpr(
        "load_area",
        f"transform(numeric_inputs || categorical_inputs, {column_index_sql}) AS slots",
    ).selectExpr(
        "load_area",
        "size(slots) AS slots",
        *(f"coalesce(get(slots, {i}), 0) AS slot_{i}" for i in positions),
    )
    values_sql = ", ".join(f"double({name})" for name in input_cols)
    element_exprs = (f"get(given, slot_{i})" for i in positions)
    inputs_sql = f"slice(array({', '.join(element_exprs)}), 1, slots)"
    joined_df = join_lookup_table(
        df, slots_df, size=encoders_df.count() if num_areas is None else num_areas
    )
    values_df = joined_df.selectExpr("*", f"array({values_sql}) AS given")
    return values_df.selectExpr(*df.columns, f"{inputs_sql} AS inputs")


def with_feature_vector(df: DataFrame, encoders_df: DataFrame) -> DataFrame:
    """Add the dense feature `vector`, and the positions and names of its active indicators.

    The encoders must be fitted without a lag selection. An unseen category sets no indicator.
    """
    numeric_cols = get_existing_columns(df, NUMERIC_INPUTS)
    categorical_cols = get_existing_columns(df, CATEGORICAL_INPUTS)
    index_exprs = []
    vector_exprs = [f"array({', '.join(numeric_cols)})"]
    position_exprs = []
    name_exprs = []
    offset_sql = str(len(numeric_cols) - 1)
    # Long one-hot blocks are sliced from this constant: a one padded with zeros, followed by nulls.
    # Boolean columns use a lambda, which also stops Spark from fusing a method too long to JIT-compile.
    zeros_sql = f"array_repeat(0D, {_MAX_LEVELS})"
    template_sql = f"concat({zeros_sql}, array(1D), {zeros_sql}, array_repeat(NULL, {_MAX_LEVELS}))"
    for i, name in enumerate(categorical_cols):
        levels_sql = f"levels[{i}]"
        level_sql = f"int({name})"
        index_col = f"place_{i}"
        index_exprs.append(
            f"int(array_position({levels_sql}, {level_sql})) AS {index_col}"
        )
        start_sql = f"coalesce({_MAX_LEVELS + 2} - {index_col}, {2 * _MAX_LEVELS + 2})"
        if name in CALENDAR_INPUTS:
            vector_exprs.append(
                f"slice({template_sql}, {start_sql}, size({levels_sql}))"
            )
        else:
            vector_exprs.append(
                f"transform({levels_sql}, level -> double(level = {level_sql}))"
            )
        position_exprs.append(f"if({index_col} > 0, {offset_sql} + {index_col}, -1)")
        name_exprs.append(
            f"if({index_col} > 0, {indicator_name_sql(repr(name), level_sql)}, '')"
        )
        offset_sql += f" + size({levels_sql})"
    indexed_df = join_lookup_table(
        df, encoders_df.select("load_area", "levels")
    ).selectExpr("*", *index_exprs)
    return indexed_df.selectExpr(
        *df.columns,
        f"concat({', '.join(vector_exprs)}) AS vector",
        f"array_remove(array({', '.join(position_exprs)}), -1) AS one_positions",
        f"array_remove(array({', '.join(name_exprs)}), '') AS one_names",
    )
