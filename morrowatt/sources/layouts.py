"""Partitioning and within-file sort order for stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from morrowatt.functions.clock import UTC

# URL encoding and the prefix preserve any area code in a path, even an empty or numeric one.
_PARTITION_EXPRESSIONS: dict[str, Callable[[], Column]] = {
    "area": lambda: F.expr("'@' || url_encode(load_area)"),
    "utc_month": lambda: F.substring(UTC.date().cast("string"), 1, 7),
    "local_year": lambda: F.expr("string(year(local_date))"),
    "area_bucket": lambda: F.expr("string(pmod(xxhash64(load_area), 16))"),
}

AREA_FROM_PARTITION = "url_decode(substring(area, 2))"


@dataclass(frozen=True)
class Layout:
    """A table's derived partition columns (`folders`) and within-file sort order (`order`).

    `stretch` is an extra rebalance key expression that lets several tasks write one partition.
    Set `tiny_folders` when partitions are so small that file creation dominates the write cost.
    """

    folders: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    stretch: str = "0"
    tiny_folders: bool = False

    def with_folders(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: _PARTITION_EXPRESSIONS[name]() for name in self.folders}
        )

    def path_of(self, partition_values: Sequence[str]) -> str:
        """Return a partition's relative path as Spark writes it.

        Of the characters that Spark escapes, only `%` and `*` can occur in partition values.
        """
        path = "/".join(
            f"{name}={value}" for name, value in zip(self.folders, partition_values)
        )
        return path.replace("%", "%25").replace("*", "%2A")

    def writer(
        self, df: DataFrame, replace_all: bool, dealt: bool = False
    ) -> DataFrameWriter:
        """Build a writer that overwrites the whole table, or only the partitions present in `df`.

        `df` must have the partition columns added by `with_folders`. Rebalancing writes one file
        per small partition and splits large ones across tasks. Set `dealt` to skip the rebalance
        when the rows are already distributed this way.
        """
        if self.tiny_folders:
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            df = df.repartition(parallelism, *self.folders)
        elif self.folders and not dealt:
            keyed_df = df.withColumn("stretch", F.expr(self.stretch))
            df = keyed_df.hint("rebalance", *self.folders, "stretch").drop("stretch")
        if self.order:
            df = df.sortWithinPartitions(*map(F.expr, (*self.folders, *self.order)))
        writer = df.write.mode("overwrite").partitionBy(*self.folders)
        return writer.option(
            "partitionOverwriteMode", "static" if replace_all else "dynamic"
        )


def make_area_layout(ts_col: str) -> Layout:
    """Build a layout partitioned by area that splits long series into files of about four years."""
    return Layout(
        ("area",), (ts_col,), stretch=f"unix_seconds({ts_col}) DIV {1461 * 86400}"
    )


FLAT = Layout()
BY_AREA = make_area_layout("ts")
BY_AREA_BUCKET = Layout(("area_bucket",), ("load_area", "ts"))
BY_MONTH = Layout(("utc_month",), ("load_area", "ts"))
BY_LOCAL_YEAR = Layout(("local_year",), ("load_area", "local_date"))
