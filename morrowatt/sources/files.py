"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
from collections import defaultdict
from os.path import commonprefix
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_MAX_INDIVIDUAL_FILE_LOOKUPS = 32
# Matches any trailing `name=value` partition directories and the file name.
_PARTITION_SUFFIX_PATTERN = re.compile(r"(/[^/=]*=[^/]*)*/[^/]*$")


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path or URI."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(jvm_path)]


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the input files of `rows`, regardless of file size skew."""
    paths_by_table = defaultdict(list)
    for path in [] if rows.isStreaming else map(unquote, rows.inputFiles()):
        paths_by_table[_PARTITION_SUFFIX_PATTERN.sub("", path)].append(path)
    return sum(
        _estimate_table_bytes(rows.sparkSession, paths)
        for paths in paths_by_table.values()
    )


def set_flag(spark: SparkSession, path: str, raised: bool) -> None:
    """Write a flag file: one byte if true, empty if false, so it cannot be partially written."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, True)
    try:
        if raised:
            stream.write(ord("1"))
    finally:
        stream.close()


def is_flag_set(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).getLen() > 0


def add_mark(spark: SparkSession, folder: str, number: int) -> None:
    """Write a commit marker for step `number` under `folder`."""
    set_flag(spark, f"{folder}/_complete/{number}", True)


def get_latest_marker(spark: SparkSession, folder: str) -> int:
    """Return the highest step number committed by `add_mark`, or 0 if there is none."""
    return max(map(int, list_directory(spark, f"{folder}/_complete")), default=0)


def _estimate_table_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Sum the file sizes. For many files, measure their whole common directory in one call."""
    if len(paths) > _MAX_INDIVIDUAL_FILE_LOOKUPS:
        paths = [commonprefix(paths).rpartition("/")[0] + "/"]
    resolved = [hadoop_path(spark, path) for path in paths]
    summaries = [
        fs.getContentSummary(jvm_path)
        for fs, jvm_path in resolved
        if fs.exists(jvm_path)
    ]
    return sum(summary.getLength() for summary in summaries)
