"""Convert legacy ARC archives to WARC, and read WARC archives.

The first pass lists every record with its payload digest and selects one original per duplicated
payload across all files. The second pass streams each ARC file into a WARC file, writing duplicates
as revisit records. Payloads are never shuffled, and a task holds one record in memory at a time.
Tasks open files through `pyarrow.fs`, which supports shared filesystems, HDFS, S3 and GCS.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrowatt.llm.archive_records import read_arc, read_warc, build_warc_record
from morrowatt.llm.batches import SLICE_SIZE
from morrowatt.llm.joins import group_for_cogroup, skew_join
from morrowatt.sources.files import hadoop_path, list_directory
from morrowatt.sources.scratch import materialize, materialize_with_metrics

MIN_REVISIT_BYTES = 1000

_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, http_head string, "
    "payload_bytes long, payload_digest string"
)
_MANIFEST_SCHEMA = (
    "source string, path string, records long, revisits long, damaged long"
)
_ROW_BYTES = 500


def convert_arc_files(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression: int = 1,
) -> DataFrame:
    """Convert each .arc(.gz) file under `source_dir` to a .warc.gz file under `target_dir`.

    `target_dir` must be new or empty. HTTP responses with identical payloads of at least
    `min_revisit_bytes` are deduplicated: the one with the lowest `precedence` remains a response
    and the rest become revisit records. `precedence` is an expression over the columns of
    `list_arc_records` and defaults to the date; ties are broken by the smallest record ID. Version
    blocks become warcinfo records, and content without an HTTP header becomes resource records.

    Returns a manifest with one row per file: its `source`, output `path`, and counts of `records`,
    `revisits` and skipped corrupt sections (`damaged`). Empty payloads remain responses, like other
    small payloads. Every occurrence of a duplicate record is written with its own ID. The manifest
    is empty if there are no input files.
    """
    if list_directory(spark, target_dir):
        raise FileExistsError(f"{target_dir} is not empty")
    target_dir = qualify_path(spark, target_dir)
    files_df, num_partitions = _list_archive_files(spark, source_dir, "*.{arc,arc.gz}")
    records_df = _read_arc_records(files_df, num_partitions).withColumn(
        "precedence", F.col("date") if precedence is None else precedence
    )
    candidates_df = materialize(
        records_df.where(
            (F.col("http_head") != "") & (F.col("payload_bytes") >= min_revisit_bytes)
        )
        .withColumn("capture", F.struct("precedence", "record_id", "url", "date"))
        .select("name", "offset", "payload_digest", "capture")
    )
    originals_df = (
        candidates_df.groupBy("payload_digest")
        .agg(F.min("capture").alias("original"), F.count("*").alias("members"))
        .where("members > 1")
    )
    revisits_df = (
        skew_join(candidates_df, originals_df, "payload_digest", by="capture")
        .where("capture.record_id != original.record_id")
        .select("name", "offset", "original.record_id", "original.url", "original.date")
    )

    def convert_file(file_table: pa.Table, revisits_table: pa.Table) -> pa.Table:
        path = file_table["path"][0].as_py()
        name = file_table["name"][0].as_py()
        originals_by_offset = {row["offset"]: row for row in revisits_table.to_pylist()}
        # Strip the extension only from compressed files, so x.arc and x.arc.gz cannot collide.
        output_path = f"{target_dir}/{name.removesuffix('.arc.gz')}.warc.gz"
        num_written = num_corrupt = 0
        with open_archive(path) as stream, create_archive(
            output_path, compression
        ) as append:
            for record in read_arc(stream):
                if record:
                    append(
                        build_warc_record(
                            record, name, originals_by_offset.get(record.offset)
                        )
                    )
                num_written, num_corrupt = num_written + bool(record), num_corrupt + (
                    not record
                )
        counts = {
            "records": [num_written],
            "revisits": [len(originals_by_offset)],
            "damaged": [num_corrupt],
        }
        return pa.table({"source": [path], "path": [output_path], **counts})

    def group_by_file(df: DataFrame) -> GroupedData:
        return group_for_cogroup(df.repartition(num_partitions, "name"), "name")

    return materialize(
        group_by_file(files_df)
        .cogroup(group_by_file(revisits_df))
        .applyInArrow(convert_file, _MANIFEST_SCHEMA)
    )


def list_arc_records(spark: SparkSession, directory: str) -> DataFrame:
    """List each readable ARC record's file `name`, `offset` and metadata (see `read_warc_files`)."""
    return _read_arc_records(*_list_archive_files(spark, directory, "*.{arc,arc.gz}"))


def read_warc_files(
    spark: SparkSession, directory: str, with_payload: bool = True
) -> DataFrame:
    """Read the records of all .warc(.gz) files under a directory.

    Returns `record_id`, `record_type`, `url`, `date`, `http_head`, `payload_bytes`, the hexadecimal
    SHA-1 `payload_digest`, `refers_to` and `payload`. Revisit records have an empty payload and
    the original record's payload digest.
    """

    def read_records(path: str, _: str) -> Iterator[dict]:
        with open_archive(path) as stream:
            yield from read_warc(stream)

    schema = f"{_RECORD_SCHEMA}, refers_to string" + (
        ", payload binary" if with_payload else ""
    )
    return _map_files(
        *_list_archive_files(spark, directory, "*.{warc,warc.gz}"), read_records, schema
    )


def join_original_records(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record a revisit refers to, or null."""
    records_df = materialize(records_df)
    revisits_df = records_df.where("refers_to IS NOT NULL")
    ref_counts_df = revisits_df.groupBy("refers_to").agg(F.count("*").alias("members"))
    lookup_df = records_df.select("record_id", F.struct(*columns)).toDF(
        "refers_to", "original"
    )
    originals_df = ref_counts_df.join(lookup_df, "refers_to", "left").dropDuplicates(
        ["refers_to"]
    )
    resolved_df = skew_join(revisits_df, originals_df, "refers_to", by="record_id")
    return records_df.where("refers_to IS NULL").unionByName(
        resolved_df, allowMissingColumns=True
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so all tasks resolve it identically."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_stream(fs_path, None), 1 << 20) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        )


@contextmanager
def create_archive(path: str, compression: int) -> Iterator[Callable[[bytes], object]]:
    """Yield a function that appends a record as a gzip member.

    Records are written to a temporary file, which is renamed to `path` on success.
    """
    fs, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, None, buffer_size=1 << 20) as stream:
        yield lambda record: stream.write(zlib.compress(record, compression, wbits=31))
    fs.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _list_archive_files(
    spark: SparkSession, directory: str, pattern: str
) -> tuple[DataFrame, int]:
    """Return matching files (`path` and relative `name`) and a partition count of one per file."""
    listing_df = spark.read.load(
        directory, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    relative_path = F.substr("path", F.lit(len(qualify_path(spark, directory)) + 2))
    files_df, metrics = materialize_with_metrics(
        listing_df.select("path", relative_path.alias("name"))
    )
    return files_df, max(1, metrics["size"])


def _read_arc_records(files_df: DataFrame, num_partitions: int) -> DataFrame:
    def read_records(path: str, name: str) -> Iterator[dict]:
        with open_archive(path) as stream:
            for record in filter(None, read_arc(stream)):
                yield {
                    "name": name,
                    "offset": record.offset,
                    "record_id": record.record_id(name),
                    "record_type": record.warc_type,
                    "url": record.url,
                    "date": record.date,
                    "http_head": record.http_head.decode("latin-1"),
                    "payload_bytes": len(record.block) - len(record.http_head),
                    "payload_digest": record.payload_sha1.hex(),
                }

    return _map_files(
        files_df,
        num_partitions,
        read_records,
        f"name string, offset long, {_RECORD_SCHEMA}",
    )


def _map_files(
    files_df: DataFrame,
    num_partitions: int,
    read_records: Callable[[str, str], Iterator[dict]],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for row in read_records(file["path"], file["name"]):
                rows.append(row)
                if (
                    buffered_bytes := buffered_bytes + row["payload_bytes"] + _ROW_BYTES
                ) > 4 * SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files_df.repartition(num_partitions, "name").mapInArrow(
        process_partition, schema
    )
