"""Join and sampling helpers that keep tasks small when keys are heavily skewed."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from morrowatt.llm.expressions import get_columns
from morrowatt.operators.skew import join_lookup_table
from morrowatt.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
# Caps both the number of salted keys and the salts per key. Any key left out by this cap holds at
# most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
_DEFAULT_ROW_BYTES_SQL = "1024"


def broadcast_if_small(materialized_df: DataFrame, row_bytes: str = "32") -> DataFrame:
    """Add a broadcast hint if the table is small. `row_bytes` is a SQL expression for row size."""
    return (
        F.broadcast(materialized_df)
        if _is_broadcastable(materialized_df, row_bytes)
        else materialized_df
    )


def join_by_id(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    row_bytes: str = "32",
) -> DataFrame:
    """Join on a non-skewed key, broadcasting `lookup_df` if it is small to avoid a shuffle."""
    return rows.join(broadcast_if_small(materialize(lookup_df), row_bytes), key, how)


def anti_join_by_id(
    rows: DataFrame, excluded_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose key is null or not in `excluded_df`, preserving all columns."""
    return join_by_id(rows, excluded_df.select(key), key, "left_anti").select(
        get_columns(rows)
    )


def group_for_cogroup(rows: DataFrame, *keys: str) -> GroupedData:
    """Group one side of a cogroup, re-aliasing columns in case both sides have the same source."""
    return rows.toDF(*rows.columns).groupBy(*keys)


def salt_skewed_keys(
    rows: DataFrame, lookup_df: DataFrame, key: str, by: str, rows_per_salt: int = 100
) -> tuple[DataFrame, DataFrame]:
    """Add a `salt` column to both sides that splits each hot key's rows by a hash of column `by`.

    `lookup_df` has one row per key, with the key's row count in `members`. It is read twice, so it
    should be materialized. Only its hot keys are replicated, once per `rows_per_salt` rows.
    """
    required_salts = F.least(
        F.ceil(F.col("members") / rows_per_salt), F.lit(MAX_HOT_KEYS)
    )
    hot_keys = (
        lookup_df.filter(required_salts > 1)
        .orderBy(F.desc("members"), key)
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = F.broadcast(hot_keys.select(key, required_salts.alias("salts")))
    num_salts = F.coalesce("salts", F.lit(1))
    salted = rows.join(salt_counts, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(by), num_salts)
    )
    replicated = lookup_df.join(salt_counts, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.drop("salts"), replicated.drop("salts", "members")


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, by: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join on a skewed key. See `salt_skewed_keys` for `lookup_df`'s schema.

    `lookup_df` is computed once and broadcast if it is small. Otherwise the join is salted and
    only the list of hot keys is broadcast.
    """
    lookup_df = materialize(lookup_df)
    if _is_broadcastable(lookup_df, _DEFAULT_ROW_BYTES_SQL):
        return rows.join(F.broadcast(lookup_df.drop("members")), key, how)
    salted, replicated = salt_skewed_keys(rows, lookup_df, key, by)
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def bounded_sample(rows: DataFrame, size: int, per: str | None = None) -> DataFrame:
    """Sample up to `size` distinct rows, stratified by `per` if given, independent of row order."""
    hashed = rows.select(
        F.struct("*").alias("row"),
        F.xxhash64(per or F.lit(0)).alias("stratum"),
        (F.xxhash64("*") / 2.0**64 + 0.5).alias("draw"),
    )
    with_counts = join_lookup_table(
        hashed, hashed.groupBy("stratum").count(), ["stratum"], spread_by="draw"
    )
    # Downsample first so each window partition has about 2 * `size` rows, whatever the stratum size.
    downsampled = with_counts.filter(
        F.col("draw") * F.col("count") <= 2 * size
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("stratum").orderBy("draw"))
    return (
        downsampled.withColumn("place", row_number)
        .filter(F.col("place") <= size)
        .select("row.*")
    )


def _is_broadcastable(materialized_df: DataFrame, row_bytes: str) -> bool:
    return (
        materialized_df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )
