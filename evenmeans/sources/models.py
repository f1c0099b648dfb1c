"""Model persistence as single-line JSON, which round-trips doubles and is readable by Spark.

Jobs that save incrementally use a `ModelHistory`: a directory with one model file per version.
"""

import json
import logging
from dataclasses import dataclass, field
from itertools import islice
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmeans.sources import folders
from evenmeans.sources.centers import as_centers

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """Cluster centers, their version, and any additional state needed to resume the job."""

    centers: np.ndarray
    version: int = 0
    details: dict[str, Any] = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to `path`, atomically replacing any existing file."""
        payload = {
            "version": self.version,
            "centers": self.centers.tolist(),
            "details": self.details,
        }
        folders.write_small_file(spark, path, json.dumps(payload) + "\n")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        payload = json.loads(folders.read_small_file(spark, path))
        return cls(
            as_centers(payload["centers"]), payload["version"], payload["details"]
        )


@dataclass(frozen=True)
class ModelHistory:
    """A directory of successive model versions.

    If `keep` is set, versions rotate through that many files, which bounds the directory size.
    """

    spark: SparkSession
    folder: str
    keep: int | None = None

    def _path(self, version: int) -> str:
        return (
            f"{self.folder}/{version % self.keep if self.keep else version:010d}.json"
        )

    def save(self, model: Model) -> None:
        model.save(self.spark, self._path(model.version))

    def load(self, version: int) -> Model:
        model = Model.load(self.spark, self._path(version))
        if model.version != version:
            raise FileNotFoundError(f"version {version} is not kept in {self.folder}")
        return model

    def numbers(self) -> list[int]:
        """Return the sorted file numbers. These equal the saved versions if `keep` is unset."""
        stems = (
            name.removesuffix(".json")
            for name in folders.list_names(self.spark, self.folder)
        )
        return sorted(int(stem) for stem in stems if stem.isdigit())

    def read(self, file_number: int) -> Model | None:
        """Load a model by file number, or return None if the file is partially written."""
        try:
            return Model.load(self.spark, self._path(file_number))
        except json.JSONDecodeError:
            log.warning("Ignoring the half-written model %s", self._path(file_number))
            return None

    def latest(self) -> Model | None:
        """Return the latest fully written model, or None if there is none."""
        valid_models = filter(None, map(self.read, reversed(self.numbers())))
        return max(
            islice(valid_models, self.keep or 1),
            key=lambda model: model.version,
            default=None,
        )

    def table(self) -> DataFrame:
        """Read all fully written versions as a DataFrame: `version`, `cluster_no`, `center`."""
        reader = self.spark.read.schema("version bigint, centers array<array<double>>")
        models = reader.json(self.folder, mode="DROPMALFORMED")
        return models.select(
            "version", F.posexplode("centers").alias("cluster_no", "center")
        )
