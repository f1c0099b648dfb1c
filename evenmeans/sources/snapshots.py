"""Versioned snapshots of a group of Parquet tables, for jobs that read and update the same table.

Each table is a list of directories shared across snapshots, so appends never rewrite data.
An update reads snapshot n and writes snapshot n + 1, which is committed only once its centers
are saved under that version. An update that fails partway therefore has no visible effect and
is safe to retry. Concurrent writers are not supported.
"""

from collections.abc import Collection, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from evenmeans.sources.models import Model, ModelHistory


class SnapshotStore:
    """Stores snapshots under `root`. `schemas` maps table names to DDL schemas."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, str]):
        self._spark = spark
        self._root = root
        self._schemas = schemas
        self._published = ModelHistory(spark, f"{root}/published")

    def read(self) -> tuple[np.ndarray, dict[str, DataFrame]]:
        """Return the centers and tables of the latest published snapshot."""
        model = self._published.latest()
        if model is None:
            raise FileNotFoundError(f"no snapshot has been published in {self._root}")
        tables = {}
        for name, schema in self._schemas.items():
            paths = [f"{self._root}/{folder}" for folder in model.details.get(name, [])]
            tables[name] = self._spark.read.schema(schema).parquet(*paths)
        return model.centers, tables

    def append(
        self, centers: np.ndarray, replace: Collection[str] = (), **rows: DataFrame
    ) -> None:
        """Publish a snapshot that truncates the tables in `replace`, then appends `rows`."""
        current = self._published.latest()
        version, manifest = (
            (0, {}) if current is None else (current.version + 1, current.details)
        )
        manifest = {
            name: paths for name, paths in manifest.items() if name not in replace
        }
        for name, df in rows.items():
            manifest.setdefault(name, []).append(f"{version:06d}/{name}")
            df.write.mode("overwrite").parquet(f"{self._root}/{manifest[name][-1]}")
        self._published.save(Model(centers, version, manifest))

    def rewrite(self, centers: np.ndarray, **tables: DataFrame) -> None:
        """Publish a snapshot containing only `tables`, sharing no directories with earlier ones."""
        self.append(centers, self._schemas, **tables)
