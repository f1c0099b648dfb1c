"""Socially fair k-means on Spark: clustering that minimizes the maximum group cost."""

import sys

from pyspark import cloudpickle

from evenmeans.operators.areas import underserved_areas
from evenmeans.operators.assign import assign_nearest
from evenmeans.operators.costs import fair_objective, group_costs
from evenmeans.operators.history import assignment_history, costs_as_of
from evenmeans.operators.keyed import fair_kmeans_per_key
from evenmeans.operators.kmeans import (
    fair_kmeans,
    minibatch_fair_kmeans,
    multi_group_fair_kmeans,
    standard_kmeans,
    trimmed_fair_kmeans,
)
from evenmeans.operators.mixtures import (
    generate_centers,
    generate_points,
    mixture_request,
)
from evenmeans.operators.points import (
    filter_group,
    group_counts,
    keep_valid,
    project_features,
    repartition_points,
    shuffle_points,
)
from evenmeans.operators.proportional import proportional_assignment
from evenmeans.operators.seeding import init_centers
from evenmeans.operators.stats import (
    cluster_group_means,
    cluster_group_scatter,
    cluster_group_sums,
    cluster_weights,
    fair_centers,
    point_residuals,
)
from evenmeans.operators.unlabelled import missing_label_bounds
from evenmeans.plans.compare import compare_clusterings, compare_files
from evenmeans.plans.generate import generate_dataset
from evenmeans.sources.models import Model
from evenmeans.sources.text import read_points, write_points

# Pickle the small amount of task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Model",
    "assign_nearest",
    "assignment_history",
    "cluster_group_means",
    "cluster_group_scatter",
    "cluster_group_sums",
    "cluster_weights",
    "compare_clusterings",
    "compare_files",
    "costs_as_of",
    "fair_centers",
    "fair_kmeans",
    "fair_kmeans_per_key",
    "fair_objective",
    "filter_group",
    "generate_centers",
    "generate_dataset",
    "generate_points",
    "group_costs",
    "group_counts",
    "init_centers",
    "keep_valid",
    "minibatch_fair_kmeans",
    "missing_label_bounds",
    "mixture_request",
    "multi_group_fair_kmeans",
    "point_residuals",
    "project_features",
    "proportional_assignment",
    "read_points",
    "repartition_points",
    "shuffle_points",
    "standard_kmeans",
    "trimmed_fair_kmeans",
    "underserved_areas",
    "write_points",
]
