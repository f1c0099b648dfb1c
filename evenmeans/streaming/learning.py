"""Streaming fair k-means. Both jobs keep K x D moments as state and read each point only once."""

from collections.abc import Sequence
from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from evenmeans.functions import placement
from evenmeans.functions.moments import Moments
from evenmeans.operators.blocks import PointBlocks
from evenmeans.operators.lloyd import ScopedCenters, compute_moments
from evenmeans.operators.points import GROUPS, filter_group
from evenmeans.sources.centers import CentersLike, as_centers
from evenmeans.sources.models import Model, ModelHistory
from evenmeans.streaming.runner import Trigger, start_query

# Number of most recent batches whose models are retained.
MAX_RETAINED_MODELS = 8


class OnlineFairKMeans:
    """Updates the centers after each batch, exponentially decaying the weight of earlier points.

    Each batch is assigned to the current centers, and its moments are added to `decay` times the
    accumulated moments: 0 uses only the latest batch, and 1 applies no decay. Each batch saves a
    model versioned by batch ID, with `gamma` and the accumulated `moments` in its details.
    """

    def __init__(
        self,
        folder: str,
        start: CentersLike,
        decay: float = 0.5,
        groups: Sequence[str] = GROUPS,
    ):
        if not 0 <= decay <= 1:
            raise ValueError("decay must lie between 0 and 1")
        self._folder = folder
        self._decay = decay
        self._groups = groups
        self._initial = Model(as_centers(start), details={"gamma": 0.5})

    def history(self, spark: SparkSession) -> ModelHistory:
        return ModelHistory(spark, f"{self._folder}/models", MAX_RETAINED_MODELS)

    def model(self, spark: SparkSession) -> Model:
        """Return the latest saved model, or the initial model if none has been saved."""
        return self.history(spark).latest() or self._initial

    def start(self, points: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        group_points = filter_group(points, *self._groups).select("features", "grp")
        return start_query(group_points, self.learn, self._folder, trigger)

    def learn(self, points: DataFrame, batch_id: int) -> None:
        """Update the model from one batch. A retry starts from the same model as the first attempt."""
        history = self.history(points.sparkSession)
        previous_model = history.load(batch_id - 1) if batch_id > 0 else self._initial
        deployed_centers = self._deployed(previous_model)
        (moments,) = compute_moments(
            PointBlocks.of(points), [ScopedCenters(deployed_centers)], self._groups
        )
        if not moments.weight.any():
            history.save(replace(previous_model, version=batch_id))
            return
        if saved_moments := previous_model.details.get("moments"):
            previous_moments = Moments(
                **{name: np.array(values) for name, values in saved_moments.items()}
            )
            moments = previous_moments.faded(self._decay) + moments
        centers, gamma = placement.fair(moments, deployed_centers)
        details = {
            "gamma": float(gamma),
            "moments": {
                name: values.tolist() for name, values in asdict(moments).items()
            },
        }
        history.save(Model(centers, batch_id, details))

    def _deployed(self, previous_model: Model) -> np.ndarray:
        """Return the centers used to assign the next batch."""
        return previous_model.centers


class FairUpdateJob(OnlineFairKMeans):
    """Incrementally maintains the fair update of the deployed centers over all points received.

    Points are always assigned to the deployed centers, so the result is independent of their order.
    """

    def __init__(
        self, folder: str, centers: CentersLike, groups: Sequence[str] = GROUPS
    ):
        super().__init__(folder, centers, decay=1.0, groups=groups)

    def _deployed(self, previous_model: Model) -> np.ndarray:
        return self._initial.centers
