"""Joins and row numbering that keep tasks balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.sources.files import input_bytes
from morrowatt.sources.scratch import materialize_with_metrics

# The widest lookup table has rows of about 600 bytes, so at most 180 MB is broadcast.
MAX_BROADCAST_ROWS = 300_000
SALT_BUCKETS = 32

# Hourly rows are about twenty times larger in task memory than in Parquet.
FILE_BYTES_PER_TASK = 2_000_000
_MIN_REPARTITION_TASKS = 8
# Above this partition count Spark sorts each task's shuffle output in memory. Unless the session
# configures more partitions, tasks therefore first grow to their maximum size, about 1 GB in memory.
_BYPASS_MERGE_THRESHOLD = 200
MAX_FILE_BYTES_PER_TASK = 40_000_000


def repartition_by_input_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with a partition count based on input file size; skip small inputs."""
    size_bytes = input_bytes(rows)
    num_partitions = size_bytes // FILE_BYTES_PER_TASK
    if num_partitions <= _MIN_REPARTITION_TASKS:
        return rows
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_partitions = max(
        shuffle_partitions,
        _BYPASS_MERGE_THRESHOLD,
        size_bytes // MAX_FILE_BYTES_PER_TASK,
    )
    return rows.repartition(min(num_partitions, max_partitions), *keys)


def join_lookup_table(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] = ("load_area",),
    how: str = "inner",
    spread_by: str = "ts",
    size: int | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with one narrow row per key, such as per-area statistics.

    The lookup table is materialized and counted, unless it is already stored and `size` gives an
    upper bound on its row count. Small tables use a broadcast join and larger ones a salted join.
    """
    if size is None:
        lookup_df, metrics = materialize_with_metrics(lookup_df)
        size = metrics["size"]
    if size <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how, spread_by)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] = ("load_area",),
    how: str = "inner",
    spread_by: str = "ts",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the join key to spread its rows across tasks.

    Each side gets its own shuffle, so Spark can split a salt bucket that is still too large.
    """
    salted_df = rows.withColumn(
        "salt", F.expr(f"int(pmod(xxhash64({spread_by}), {SALT_BUCKETS}))")
    )
    replicated_df = lookup_df.withColumn(
        "salt", F.expr(f"explode(sequence(0, {SALT_BUCKETS - 1}))")
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it might broadcast.
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def with_row_numbers(
    rows: DataFrame, group_col: str, order: str, block: str
) -> DataFrame:
    """Add each row's 1-based `position` in its group, and the group size as `group_rows`.

    `block` must be an expression that is non-decreasing in `order`. Rows are sorted only within their
    block and offset by the row counts of the preceding blocks, so no task sorts a whole group.
    """
    with_block_df = rows.withColumn("block", F.expr(block))
    block_counts_df = with_block_df.groupBy(group_col, "block").count()
    offsets_df = block_counts_df.selectExpr(
        group_col,
        "block",
        f"sum(count) OVER (PARTITION BY {group_col} ORDER BY block) - count AS rows_before",
        f"sum(count) OVER (PARTITION BY {group_col}) AS group_rows",
    )
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {group_col}, block ORDER BY {order})"
    )
    return with_block_df.join(offsets_df, [group_col, "block"]).selectExpr(
        "* EXCEPT (block, rows_before)", f"rows_before + {row_number_sql} AS position"
    )
