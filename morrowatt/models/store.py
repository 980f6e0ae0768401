"""Versioned storage for area models.

Each save writes a numbered version: first its trees, then a manifest listing the current model of
every area, then a commit marker. Readers see only the latest committed version, so an interrupted
save has no effect, and forecasts can run while new models are being trained.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.models.area_models import AreaModels
from morrowatt.models.encoding import ENCODER_SCHEMA
from morrowatt.models.forest import Forests
from morrowatt.models.tree_rows import TREE_COLUMNS
from morrowatt.operators.areas import filter_areas, except_areas
from morrowatt.sources import files
from morrowatt.sources.tables import Table


@dataclass(frozen=True)
class ModelStore:
    spark: SparkSession
    path: str

    def save(self, models: AreaModels, replace_all: bool = False) -> None:
        """Upsert `models` by area as a new version. With `replace_all`, drop all other areas."""
        version = self.version() + 1
        manifest_df = models.encoders.withColumn("saved_in", F.lit(version))
        if not replace_all:
            manifest_df = manifest_df.unionByName(
                except_areas(self.manifest(), models.encoders)
            )
        trees_df = models.forests.trees.withColumn("saved_in", F.lit(version))
        self._trees.part("version", version).overwrite(trees_df)
        self._manifests.part("version", version).overwrite(manifest_df)
        files.add_mark(self.spark, self.path, version)

    def load(self, areas: Collection[str] | None = None) -> AreaModels:
        """Load the current models, optionally for `areas` only. Raise if one of them has no model."""
        manifest_df = filter_areas(
            self.manifest(), areas, complaint="No stored model for"
        )
        versions_df = manifest_df.select("load_area", "saved_in")
        (min_version,) = versions_df.selectExpr("coalesce(min(saved_in), 0)").first()
        stored_trees_df = self._trees.read().filter(f"saved_in >= {min_version}")
        trees_df = stored_trees_df.join(
            versions_df, versions_df.columns, "left_semi"
        ).drop("saved_in")
        return AreaModels(
            manifest_df.drop("saved_in"), Forests(("load_area",), trees_df)
        )

    def manifest(self) -> DataFrame:
        """Return one row per area with a model: its encoder and the version holding its trees."""
        return self._manifests.part("version", self.version()).read()

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return files.get_latest_marker(self.spark, self.path)

    @property
    def _manifests(self) -> Table:
        return self._table("manifest", ENCODER_SCHEMA)

    @property
    def _trees(self) -> Table:
        return self._table("trees", f"load_area string, {TREE_COLUMNS}")

    def _table(self, name: str, schema_ddl: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}", f"{schema_ddl}, saved_in int")
