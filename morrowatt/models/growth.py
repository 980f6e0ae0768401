"""The final training step: build tree rows from a task's binned rows.

The inner loops run several times faster as a Java UDF than in numpy, so the UDF is used whenever
Spark's Java installation includes a compiler. Both implementations produce bit-identical trees.
"""

import logging
import shutil
import struct
import subprocess
import tempfile
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from morrowatt.models.arrow import OutputSchema
from morrowatt.models.binning import POISSON_LOOKUP, BinnedRows, seed_to_salt
from morrowatt.models.tree_rows import (
    NODE_COLUMNS,
    PATH_TYPE,
    TREE_COLUMNS,
    serialize_trees,
)
from morrowatt.models.trees import ForestSettings, TreeBuilder

log = logging.getLogger(__name__)

_UDF_NAME = "morrowatt_grow_trees"
_TREE_REQUEST_SCHEMA = (
    f"cell bigint, first_category int, path {PATH_TYPE}, tree_order binary"
)


class TreeGrower:
    """Trains trees with the Java UDF, falling back to numpy.

    Tasks call `start` to emit rows with the `output` schema; `finish` converts them to tree rows.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], settings: ForestSettings):
        self.settings = settings
        self.in_java = has_java_function(rows.sparkSession)
        self._trees = OutputSchema(rows, [*keys], TREE_COLUMNS)
        self.output = (
            OutputSchema(rows, [*keys], _TREE_REQUEST_SCHEMA)
            if self.in_java
            else self._trees
        )

    def start(
        self,
        key: tuple[pa.Scalar, ...],
        rows: BinnedRows,
        trees: range,
        cell: int = 1,
        path: Sequence[dict] = (),
    ) -> pa.Table:
        """Train one key's `trees` below `cell`, or serialize a request for the Java UDF to do so."""
        depth = self.settings.max_depth - len(path)
        first_category = rows.scale.first_category
        if not self.in_java:
            tree_batches = TreeBuilder(rows, self.settings).grow(trees, depth)
            return serialize_trees(
                self.output, key, tree_batches, first_category, cell, path
            )
        header = {"cell": [cell], "first_category": [first_category]}
        header["path"] = pa.array([path], self.output.arrow.field("path").type)
        request = _serialize_tree_request(rows, trees, depth, self.settings)
        return pa.table(self.output.batch(key, header | {"tree_order": [request]}))

    def finish(self, df: DataFrame) -> DataFrame:
        if not self.in_java:
            return df
        trees_df = df.selectExpr("*", f"inline({_UDF_NAME}(tree_order))")
        return trees_df.select(*self._trees.arrow.names)


def has_java_function(spark: SparkSession) -> bool:
    """Register the Java UDF in the session if possible, and return whether it is available."""
    if spark.catalog.functionExists(_UDF_NAME):
        return True
    get_property = spark._jvm.java.lang.System.getProperty
    try:
        build_dir = _compile_udf_jar(
            get_property("java.home"), get_property("java.class.path")
        )
        spark.sql(f"ADD JAR '{Path(build_dir.name, 'morrowatt-trees.jar').as_uri()}'")
        return_type = f"array<struct<tree int, {NODE_COLUMNS}>>"
        spark.udf.registerJavaFunction(_UDF_NAME, "morrowatt.GrowTrees", return_type)
    except (OSError, subprocess.CalledProcessError, AnalysisException) as exc:
        log.warning("Growing trees with numpy, which is slower: %s", exc)
        return False
    return True


@cache
def _compile_udf_jar(java_home: str, class_path: str) -> tempfile.TemporaryDirectory:
    """Build the UDF's JAR in a temporary directory that is kept for the life of the process."""
    build_dir = tempfile.TemporaryDirectory(prefix="morrowatt-")
    classes_dir = Path(build_dir.name, "morrowatt-trees")
    source_file = Path(__file__).with_name("GrowTrees.java")
    options = [
        "-proc:none",
        "-source",
        "17",
        "-target",
        "17",
        "-cp",
        class_path,
        "-d",
        classes_dir,
    ]
    compiler = Path(java_home, "bin", "javac")
    subprocess.run([compiler, *options, source_file], check=True, capture_output=True)
    Path(shutil.make_archive(classes_dir, "zip", classes_dir)).rename(
        classes_dir.with_suffix(".jar")
    )
    return build_dir


def _serialize_tree_request(
    rows: BinnedRows, trees: range, depth: int, settings: ForestSettings
) -> bytes:
    """Serialize a training request. The field order must match what the Java UDF reads."""
    scale = rows.scale
    sizes = (
        len(rows.units),
        len(scale.cuts),
        scale.first_category,
        depth,
        settings.min_leaf_rows,
    )
    label_scale = (scale.least, scale.centre, scale.most, scale.unit)
    header = struct.pack(
        "<7iQ4d",
        trees.start,
        len(trees),
        *sizes,
        seed_to_salt(settings.seed),
        *label_scale,
    )
    bins = rows.bins.astype("<u2", casting="safe")
    arrays = (POISSON_LOOKUP, scale.starts, scale.value, rows.units, rows.hashes, bins)
    dtypes = ("u1", "<i4", "<f8", "<i8", "<u4", "<u2")
    return b"".join([header, *map(np.ascontiguousarray, arrays, dtypes)])
