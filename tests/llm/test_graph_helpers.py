import random

import pytest
from pyspark.sql import functions as F

from evenmeans.llm import components, joins
from evenmeans.sources.small import small_frame
from tests.llm.corpus import sorted_rows, physical_plan, connected_component_ids


def test_components_of_chains_stars_and_isolated_nodes_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    rng = random.Random(1)
    node_ids = [rng.randrange(-(2**63), 2**63) for _ in range(330)]
    pairs = (
        {(i, i + 1) for i in range(200)}
        | {(i, 250) for i in range(210, 300)}
        | {(320, 320)}
    )
    nodes = small_frame(
        spark, zip(node_ids, range(330)), "node bigint, least_id bigint"
    )
    edges = small_frame(
        spark, [(node_ids[a], node_ids[b]) for a, b in pairs], "a bigint, b bigint"
    )

    actual = components.with_components(nodes, edges).select("least_id", "component_id")

    expected = connected_component_ids(
        range(330), lambda a, b: (a, b) in pairs or (b, a) in pairs
    )
    assert sorted_rows(actual.collect()) == sorted_rows(enumerate(expected))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, how
):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = spark.range(600, numPartitions=6).select("id", join_key.alias("key"))
    lookup_df = spark.range(0, 300).select(
        F.col("id").alias("key"), (-F.col("id")).alias("fact")
    )
    broadcast_df = joins.lookup_join(skewed_df, lookup_df, "key", how)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 40)

    salted_df = joins.lookup_join(skewed_df, lookup_df, "key", how)

    assert "_salt" in physical_plan(salted_df) and "_salt" not in physical_plan(
        broadcast_df
    )
    assert sorted_rows(salted_df.collect()) == sorted_rows(broadcast_df.collect())
