"""Independent training and batch scoring jobs that share only a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenmeans.operators.assign import assign_nearest
from evenmeans.operators.kmeans import CentersOrK, fair_kmeans
from evenmeans.sources.models import Model
from evenmeans.sources.tables import write_table


def train_model(
    points: DataFrame, start: CentersOrK, iterations: int, path: str, **options
) -> Model:
    """Fit a fair model and save it to the file `path`. `options` are passed to `fair_kmeans`."""
    fitted = fair_kmeans(points, start, iterations, **options)
    gammas = [iteration.gamma for iteration in fitted.iterations]
    model = Model(fitted.centers, details={"gammas": gammas})
    model.save(points.sparkSession, path)
    return model


def score_points(
    points: DataFrame, model_path: str, table_path: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Score each point and write the `keep` columns, `grp`, `cluster_no` and `dist` to a table."""
    model = Model.load(points.sparkSession, model_path)
    assigned = assign_nearest(points, model.centers)
    return write_table(assigned.select(*keep, "grp", "cluster_no", "dist"), table_path)
