"""Assign points to their nearest centers using a projection, with no join or shuffle."""

from collections.abc import Callable, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenmeans.functions.arrow import MALFORMED_VECTORS_MESSAGE, to_matrix, to_vectors
from evenmeans.functions.nearest import find_nearest_centers, create_search
from evenmeans.functions.vectors import is_vector, sql_array, sql_double, sql_sum
from evenmeans.sources.centers import CentersLike, as_centers

# Up to this many center coordinates, a native expression is faster than a Python UDF round trip.
MAX_NATIVE_CENTER_VALUES = 64

Kernel = Literal["auto", "native", "arrow"]


def assign_nearest(
    points: DataFrame, centers: CentersLike, kernel: Kernel = "auto"
) -> DataFrame:
    """Add the nearest center's index `cluster_no`, distance `dist` and squared distance `cost`.

    Ties go to the lowest index. Both kernels give identical results, including on streaming
    DataFrames. A set of centers too large to send to the executors is rejected, never truncated.
    """
    centers = as_centers(centers)
    if kernel == "auto":
        kernel = "native" if centers.size <= MAX_NATIVE_CENTER_VALUES else "arrow"
    assign = {"native": _assign_natively, "arrow": _assign_with_arrow}[kernel]
    return assign(points, centers).withColumn("dist", F.sqrt("cost"))


def with_vector_columns(
    points: DataFrame,
    dims: int,
    compute: Callable[[np.ndarray], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each batch of feature vectors."""
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(fields))

    @F.arrow_udf(fields)
    def compute_columns(features: pa.Array) -> pa.Array:
        results = compute(to_matrix(features, dims))
        arrays = [
            (to_vectors(values) if values.ndim == 2 else pa.array(values)).cast(
                field.type
            )
            for values, field in zip(results, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    computed = points.withColumn("_computed", compute_columns("features"))
    new_columns = {name: F.col("_computed")[name] for name in fields.names}
    return computed.withColumns(new_columns).drop("_computed")


def _assign_with_arrow(points: DataFrame, centers: np.ndarray) -> DataFrame:
    search = create_search(centers)
    assigned = with_vector_columns(
        points,
        centers.shape[1],
        lambda batch: find_nearest_centers(search, batch),
        "cluster_no int, cost double",
    )
    # `cluster_no` is never null. Marking it non-nullable stops a downstream join from adding a
    # null filter, which would make Catalyst evaluate the UDF twice.
    return assigned.withColumn("cluster_no", F.coalesce("cluster_no", F.lit(0)))


def _assign_natively(points: DataFrame, centers: np.ndarray) -> DataFrame:
    dims = centers.shape[1]
    coordinates = [F.col("features")[dim] for dim in range(dims)]
    coordinates[0] = F.when(is_vector("features", dims), coordinates[0]).otherwise(
        F.raise_error(MALFORMED_VECTORS_MESSAGE)
    )
    # Non-nullable coordinates avoid a null check per term in the generated code.
    scalars = {
        f"_x{dim}": F.coalesce(value, F.lit(0.0))
        for dim, value in enumerate(coordinates)
    }

    def build_cost_sql(center: np.ndarray) -> str:
        diffs = (
            f"({name} - {sql_double(value)})" for name, value in zip(scalars, center)
        )
        return sql_sum(f"{diff} * {diff}" for diff in diffs)

    costs_df = points.withColumns(scalars).withColumn(
        "_costs", sql_array(map(build_cost_sql, centers))
    )
    min_cost = F.array_min("_costs")
    cluster_no = (F.array_position("_costs", min_cost) - 1).cast("int")
    return costs_df.withColumns({"cluster_no": cluster_no, "cost": min_cost}).drop(
        "_costs", *scalars
    )
