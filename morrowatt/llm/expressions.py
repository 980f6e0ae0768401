"""Small helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def get_columns(df: DataFrame) -> list[Column]:
    """Return all columns of `df`, quoting their names to handle special characters."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it matches no existing column, ignoring case."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name
