"""Merge-on-read Parquet tables with overwrites and upserts. Concurrent writers are not supported.

An update writes only the changed rows, as a numbered change set that `read` merges with the base
data. `compact` later applies the change sets to the base partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from morrowatt.sources import files
from morrowatt.sources.layouts import FLAT, Layout
from morrowatt.sources.scratch import materialize

# Maximum number of partitions to list in an IN filter for partition pruning.
MAX_NAMED_FOLDERS = 5_000


def create_empty_df(spark: SparkSession, definition: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema. Spark prunes it from joins and unions."""
    return spark.sql(
        f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{definition}>>))"
    ).filter("false")


@dataclass(frozen=True)
class Table:
    """A Parquet table at `path`.

    Updates replace all rows with matching `keys`. The keys must determine a row's partition.
    """

    spark: SparkSession
    path: str
    definition: str
    layout: Layout = FLAT
    keys: Sequence[str] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.definition)

    def part(self, name: str, value: object) -> "Table":
        """Return partition `name=value` as its own table. The parent reads all partitions."""
        return replace(self, path=f"{self.path}/{name}={value}")

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return all current rows, or an empty DataFrame if the table does not exist."""
        return self._current(lambda df: df)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that `rows` map to."""
        return self._current(self._folder_filter(rows))

    def overwrite(self, rows: DataFrame, dealt: bool = False) -> None:
        """Overwrite the table. Set `dealt` to skip the shuffle for pre-partitioned `rows`."""
        if files.is_flag_set(self.spark, self._pending_flag):
            files.set_flag(self.spark, self._pending_flag, False)
        self.layout.writer(self._placed(rows), replace_all=True, dealt=dealt).parquet(
            self.path
        )

    def append(self, rows: DataFrame) -> None:
        self.layout.writer(self._placed(rows), replace_all=False).mode(
            "append"
        ).parquet(self.path)

    def update(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the rows whose keys are in `keys_df` with the result of `transform` on them."""
        self.finish_pending()
        if not self.exists():
            self.overwrite(transform(self.read()))
            return
        keys_df = materialize(keys_df.select(*self.keys).distinct())
        existing_df = self.read_beside(keys_df).join(keys_df, [*self.keys], "left_semi")
        self.replace_keys(keys_df, transform(existing_df))

    def replace_keys(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Upsert `rows` and delete any keys in `keys_df` that are missing from `rows`.

        A change is visible only once its commit marker exists, so a failed write is safe to retry.
        """
        self.finish_pending()
        if not self.exists():
            self.overwrite(rows)
            return
        rows = materialize(rows.selectExpr(*self.schema.names, "false AS deleted"))
        deletes = (
            keys_df.select(*self.keys).distinct().join(rows, [*self.keys], "left_anti")
        )
        changes = rows.unionByName(
            deletes.selectExpr("*", "true AS deleted"), allowMissingColumns=True
        )
        change_no = self._last_change() + 1
        versioned_df = changes.selectExpr("*", f"{change_no} AS change_no").hint(
            "rebalance"
        )
        self._changes.part("change", change_no).overwrite(versioned_df)
        files.add_mark(self.spark, self._changes.path, change_no)

    def replace_folders(self, affected_df: DataFrame, rows: DataFrame) -> None:
        """Overwrite the partitions that `affected_df` maps to with `rows`.

        A failure leaves those partitions incomplete until a retry. Other partitions are unaffected.
        """
        self.finish_pending()
        if not self.exists():
            self.overwrite(rows)
            return
        rows = materialize(rows)
        partition_filter = self._folder_filter(affected_df)
        self._swap(rows, materialize(self._folders_of(partition_filter(self._scan()))))
        if self._last_change():
            stale_keys = partition_filter(
                self.layout.with_folders(self._changes.read())
            ).select(*self.keys)
            stale_keys = materialize(stale_keys)
            self.replace_keys(
                stale_keys, rows.join(stale_keys, [*self.keys], "left_semi")
            )

    def compact(self) -> None:
        """Rewrite the partitions that have changes, so that any Parquet reader sees current rows.

        The new data is staged before any partition is replaced. If the job fails during the swap,
        the next update completes the swap first, so no rows are lost.
        """
        self.finish_pending()
        if self._last_change():
            changes = self._changes.read()
            self._staged_folders.overwrite(self._folders_of(changes))
            self._staged_rows.overwrite(self.read_beside(changes))
            files.set_flag(self.spark, self._pending_flag, True)
            self.finish_pending()

    def finish_pending(self) -> None:
        """Complete any pending compaction by swapping in its staged partitions."""
        if files.is_flag_set(self.spark, self._pending_flag):
            self._swap(self._staged_rows.read(), self._staged_folders.read())
            self._changes._clear()
            files.set_flag(self.spark, self._pending_flag, False)
            self._staged_rows._clear()
            self._staged_folders._clear()

    @property
    def _changes(self) -> "Table":
        return self._beside(
            "changes", f"{self.definition}, deleted boolean, change_no int"
        )

    @property
    def _staged_rows(self) -> "Table":
        return self._beside("rows", self.definition)

    @property
    def _staged_folders(self) -> "Table":
        return self._beside(
            "folders", ", ".join(f"{name} string" for name in self.layout.folders)
        )

    @property
    def _pending_flag(self) -> str:
        return f"{self.path}/_update/pending"

    def _beside(self, name: str, definition: str) -> "Table":
        return Table(self.spark, f"{self.path}/_update/{name}", definition)

    def _last_change(self) -> int:
        return (
            files.get_latest_marker(self.spark, self._changes.path) if self.keys else 0
        )

    def _current(self, partition_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge the base rows with the latest committed change for each key."""
        base_df = partition_filter(self._scan()).select(*self.schema.names)
        if not (last_change_no := self._last_change()):
            return base_df
        committed_df = self._changes.read().filter(f"change_no <= {last_change_no}")
        changes = partition_filter(self.layout.with_folders(committed_df))
        latest_sql = (
            f"max(change_no) OVER (PARTITION BY {', '.join(self.keys)}) AS newest"
        )
        upserts = changes.selectExpr("*", latest_sql).filter(
            "change_no = newest AND NOT deleted"
        )
        unchanged_df = base_df.join(
            changes.select(*self.keys), [*self.keys], "left_anti"
        )
        return upserts.select(*self.schema.names).unionByName(unchanged_df)

    def _swap(self, rows: DataFrame, partitions: DataFrame) -> None:
        """Overwrite the partitions present in `rows` and clear the rest of `partitions`."""
        self.layout.writer(self._placed(rows), replace_all=False).parquet(self.path)
        for partition in partitions.subtract(self._folders_of(rows)).toLocalIterator():
            replace(self, path=f"{self.path}/{self.layout.path_of(partition)}")._clear()

    def _clear(self) -> None:
        """Truncate the table. The empty write is partitioned so that it leaves no data files."""
        empty_df = create_empty_df(self.spark, f"{self.definition}, unused int")
        writer = empty_df.write.partitionBy("unused").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.path, mode="overwrite")

    def _scan(self) -> DataFrame:
        schema_ddl = self.definition + "".join(
            f", {name} string" for name in self.layout.folders
        )
        if not self.exists():
            return create_empty_df(self.spark, schema_ddl)
        return self.spark.read.schema(schema_ddl).parquet(self.path)

    def _folder_filter(self, rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
        partitions = self._folders_of(rows)
        partition_cols = list(self.layout.folders)
        partition_rows = partitions.take(MAX_NAMED_FOLDERS + 1)
        if not 0 < len(partition_rows) <= MAX_NAMED_FOLDERS:
            return lambda df: df.join(partitions, partition_cols, "left_semi")
        paths = ", ".join(f"'{'/'.join(partition)}'" for partition in partition_rows)
        return lambda df: df.filter(
            f"concat_ws('/', {', '.join(partition_cols)}) IN ({paths})"
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return self.layout.with_folders(rows.selectExpr(*self.schema.names))

    def _folders_of(self, rows: DataFrame) -> DataFrame:
        return self.layout.with_folders(rows).select(*self.layout.folders).distinct()
