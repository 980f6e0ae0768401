"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

They survive the loss of any executor. Each application works in a folder of its own making, which
is removed when the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Row, SparkSession

from morrowatt.sources.files import hadoop_path

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="morrowatt-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch space."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in the block. Long-running streams need this."""
    scope_dir = new_scratch_path(spark)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, jvm_path = hadoop_path(spark, scope_dir)
        fs.delete(jvm_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch Parquet and read it back, so that reuse does not recompute it."""
    path = new_scratch_path(df.sparkSession)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, Row]:
    """Materialize `df` and also return a Row with its row count (`size`) and `aggregates`."""
    materialized_df = materialize(df)
    metric_exprs = [f"{sql} AS {name}" for name, sql in aggregates.items()]
    return (
        materialized_df,
        materialized_df.selectExpr("count(*) AS size", *metric_exprs).first(),
    )


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        app_dir = f"{checkpoint_dir}/morrowatt-{uuid.uuid4().hex}"
        fs, jvm_path = hadoop_path(spark, app_dir)
        fs.mkdirs(jvm_path)
        fs.deleteOnExit(jvm_path)
        _application_folders[key] = app_dir
    return _application_folders[key]
