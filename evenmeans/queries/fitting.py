"""Queries for center initialization and variants of standard and fair k-means."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmeans.operators import keyed, kmeans, sampling, seeding, siting, stats
from evenmeans.operators.assign import assign_nearest
from evenmeans.operators.costs import fair_objective, group_costs
from evenmeans.operators.transforms import PrincipalAxes, Standardizer
from evenmeans.queries import inputs, sql
from evenmeans.sources.centers import coordinates_frame
from evenmeans.sources.folders import checkpoint, make_unique_folder
from evenmeans.sources.small import take_ordered, small_frame
from evenmeans.sources.tables import write_table

_FITTED_COORDINATES = f"SELECT cluster_no, {sql.coordinates('center')} FROM fitted"


def init_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 100 well-separated initial centers for the valid points, ignoring group labels."""
    return coordinates_frame(
        spark, seeding.init_centers(inputs.read_valid_points(spark, data_dir), 100)
    )


def group_balanced_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 50 initial centers from group A, followed by 50 from group B."""
    centers_by_group = seeding.group_balanced_init(
        inputs.read_valid_points(spark, data_dir), 50
    )
    labeled_centers = [
        (label, center)
        for label, centers in centers_by_group.items()
        for center in centers.tolist()
    ]
    rows = [(cluster_no, *row) for cluster_no, row in enumerate(labeled_centers)]
    centers = small_frame(
        spark, rows, "cluster_no int, grp string, center array<double>"
    )
    return inputs.explode_by_dimension(centers, ["cluster_no"], coord="center")


def standard_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit standard k-means to the pickups and return four centers and the iteration count (max 20)."""
    result = kmeans.standard_kmeans(
        *inputs.read_pickups_and_centers(spark, data_dir, "city4"), iterations=20
    )
    n_iterations = F.lit(len(result.iterations))
    return coordinates_frame(spark, result.centers).withColumn("n_rounds", n_iterations)


STANDARD_KMEANS_SQL = f"""
    {sql.single_fit(sql.PICKUPS, "city4", 20, "(VALUES ('standard')) methods(method)", 0.0001)}
    SELECT cluster_no, {sql.coordinates("center")}, round_no AS n_rounds FROM fitted
"""


def fair_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `k100` centers after one fair update, with the group weight `gamma`."""
    updated_centers = stats.fair_centers(
        *inputs.read_points_and_centers(spark, data_dir, "k100")
    )
    return inputs.explode_by_dimension(updated_centers, ["cluster_no"], coord="center")


FAIR_CENTERS_SQL = f"""
    {sql.single_fit(sql.POINTS, "k100", 1)}
    SELECT cluster_no, {sql.coordinates("center")}, gamma, x FROM fitted
"""


def fair_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `k100` centers after ten fair k-means iterations."""
    result = kmeans.fair_kmeans(
        *inputs.read_points_and_centers(spark, data_dir, "k100"), iterations=10
    )
    return coordinates_frame(spark, result.centers)


FAIR_KMEANS_SQL = f"{sql.single_fit(sql.POINTS, 'k100', 10)} {_FITTED_COORDINATES}"


def trimmed_fair_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five fair k-means iterations from the `k100` centers, then five more without outliers.

    Outliers are the farthest 1% of each group and are written to a table for inspection.
    """
    result, outliers = kmeans.trimmed_fair_kmeans(
        *inputs.read_points_and_centers(spark, data_dir, "k100"), 5
    )
    write_table(outliers, f"{make_unique_folder(spark, 'trimmed-fit')}/outliers")
    return coordinates_frame(spark, result.centers)


def relocate_idle_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main centers, with those that serve neither group `moved` to where they help most."""
    points, initial_centers = inputs.read_points_and_centers(spark, data_dir, "k100")
    updated_centers = siting.relocate_idle_centers(points, initial_centers)
    is_moved = F.col("cluster_no").isin(
        np.flatnonzero((updated_centers != initial_centers).any(axis=1)).tolist()
    )
    return coordinates_frame(spark, updated_centers).withColumn("moved", is_moved)


def weighted_fair_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depots after ten fair k-means iterations, weighting pickups by rider count."""
    pickups, depots = inputs.read_pickups_and_centers(spark, data_dir, "depots")
    result = kmeans.fair_kmeans(
        pickups.where(F.col("riders") >= 1), depots, 10, weight="riders"
    )
    return coordinates_frame(spark, result.centers)


WEIGHTED_FAIR_KMEANS_SQL = f"""
    {sql.single_fit(sql.PICKUPS + " WHERE riders >= 1", "depots", 10, weight="riders")}
    {_FITTED_COORDINATES}
"""


def standardized_fair_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit six fair centers for resident groups F and M, returned as z-scores and in original units."""
    residents = inputs.read_resident_points(spark, data_dir, "sex")
    scaler = Standardizer.fit(residents, len(inputs.MEASURES))
    initial_centers = inputs.center_set(spark, data_dir, "scaled6")
    scaled_centers = kmeans.fair_kmeans(
        scaler.apply(residents), initial_centers, 10, groups=("F", "M")
    ).centers
    rows = zip(
        range(len(scaled_centers)),
        scaled_centers.tolist(),
        scaler.restore(scaled_centers).tolist(),
    )
    centers = small_frame(
        spark, rows, "cluster_no int, z array<double>, center array<double>"
    )
    coordinates = inputs.explode_by_dimension(
        centers, ["cluster_no"], z="z", coord="center"
    )
    return coordinates.withColumn("coord", F.nanvl("coord", F.lit(None)))


_RESIDENTS_BY_SEX = f"""(
    SELECT features, CASE grp WHEN 'F' THEN 'A' WHEN 'M' THEN 'B' ELSE 'other' END AS grp
    FROM {sql.residents("sex")}
)"""
STANDARDIZED_FAIR_KMEANS_SQL = f"""
    {sql.single_fit(sql.standardized(_RESIDENTS_BY_SEX), "scaled6", 10)}
    SELECT cluster_no, dim, z, means[dim + 1] + z * deviations[dim + 1] AS coord
    FROM (SELECT cluster_no, {sql.coordinates("center", "z")} FROM fitted),
         {sql.scales(_RESIDENTS_BY_SEX)}
"""


def multi_group_fair_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit six centers to standardized features, minimizing `phi`, the highest community cost."""
    residents = inputs.read_resident_points(spark, data_dir, "community")
    scaled_points = Standardizer.fit(residents, len(inputs.MEASURES)).apply(residents)
    initial_centers = inputs.center_set(spark, data_dir, "scaled6")
    centers = kmeans.multi_group_fair_kmeans(
        scaled_points, initial_centers, iterations=5
    ).centers
    phi = F.lit(fair_objective(scaled_points, centers).first().phi).cast("double")
    return (
        coordinates_frame(spark, centers)
        .withColumnRenamed("coord", "z")
        .withColumn("phi", phi)
    )


def minibatch_fair_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `k100` centers after ten fair mini-batch updates (5,000 random points per group)."""
    points, initial_centers = inputs.read_points_and_centers(spark, data_dir, "k100")
    return coordinates_frame(
        spark, kmeans.minibatch_fair_kmeans(points, initial_centers, iterations=10)
    )


def reduced_fair_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four fair centers to the embeddings' top eight principal components.

    Returns each group's `cost` in the reduced space and its mean reconstruction error, `lost`.
    """
    embeddings = inputs.read_embedding_points(spark, data_dir)
    seed_vectors = [row.features for row in take_ordered(embeddings, 4, "vec_id")]
    if not seed_vectors:
        return small_frame(spark, [], "grp string, n bigint, cost double, lost double")
    pca = PrincipalAxes.fit(embeddings, inputs.EMBEDDING_DIMS, keep=8)
    projected_points = pca.apply(embeddings)
    centers = kmeans.fair_kmeans(
        projected_points, pca.project(np.array(seed_vectors)), iterations=3
    ).centers
    return (
        assign_nearest(projected_points, centers)
        .groupBy("grp")
        .agg(
            F.count("*").alias("n"),
            F.avg("cost").alias("cost"),
            F.avg("lost").alias("lost"),
        )
    )


def fair_kmeans_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save up to four fair centers per district, and return each district's group costs."""
    points = inputs.read_valid_points(spark, data_dir)
    models = keyed.fair_kmeans_per_key(
        points, "district_id", inputs.POINT_DIMS, k=4, iterations=5
    )
    saved_models = write_table(
        models, f"{make_unique_folder(spark, 'district-models')}/models"
    )
    return saved_models.select(
        "district_id", "n", F.size("centers").alias("k"), "cost_a", "cost_b"
    )


_DISTRICT_FITS = sql.fits(
    runs=f"SELECT DISTINCT district_id, 'fair', 5, -1 FROM {sql.POINTS}",
    starts=f"""
        SELECT district_id,
               row_number() OVER (PARTITION BY district_id ORDER BY min(point_id)) AS place,
               features
        FROM {sql.POINTS} GROUP BY district_id, features QUALIFY place <= 4
    """,
    points=f"SELECT district_id, features, grp, 1 FROM {sql.POINTS}",
)
FAIR_KMEANS_PER_DISTRICT_SQL = f"""
    {_DISTRICT_FITS}, {sql.scores()}
    SELECT run AS district_id, n, k, cost_a, cost_b
    FROM scores JOIN (SELECT run, count(*)::INT AS k FROM starts GROUP BY run) USING (run)
"""


def fair_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a coreset of up to 2,000 weighted points per group."""
    points = inputs.read_valid_points(spark, data_dir).select(
        "point_id", "grp", "features"
    )
    return write_table(
        sampling.fair_coreset(points), f"{make_unique_folder(spark, 'coreset')}/points"
    )


def coreset_fair_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 32 fair centers to a coreset and evaluate them on the full dataset.

    Returns each group's `cost` on the full dataset and `coreset_cost` on the coreset.
    """
    points, initial_centers = inputs.read_points_and_centers(spark, data_dir, "sweep32")
    coreset = checkpoint(sampling.fair_coreset(points.drop("district_id")))
    centers = kmeans.fair_kmeans(
        coreset, initial_centers, iterations=10, weight="weight"
    ).centers
    coreset_costs = group_costs(coreset, centers, weight="weight").toDF(
        "grp", "n_coreset", "coreset_cost"
    )
    return group_costs(points, centers).join(coreset_costs, "grp")
