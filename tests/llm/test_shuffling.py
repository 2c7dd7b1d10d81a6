"""Tests for salted joins, checkpoints and connected components."""

import random

import pyarrow as pa
from pyspark.sql.functions import expr, spark_partition_id

from fareloom.llm.components import connected_components
from fareloom.llm.shuffling import checkpoint, salted_join
from tests.llm.samples import sort_rows, make_table


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right)
        for left, right in edges
        if component_ids[left] != component_ids[right]
    ]:
        for left, right in unmerged_edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return component_ids


def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, set_setting):
    set_setting("spark.sql.adaptive.enabled", "false")
    set_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(9000).withColumn(
        "key", expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id > 10 THEN id % 500 END")
    )
    lookup_df = checkpoint(
        skewed_df.groupBy("key").count().filter("key < 400"), "lookup"
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", "count", "left")
    assert sort_rows(joined_df) == sort_rows(skewed_df.join(lookup_df, "key", "left"))
    partition_counts = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 7")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 1800


def test_checkpoint_writes_to_configured_directory(spark, set_setting, tmp_path):
    set_setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    set_setting("spark.checkpoint.dir", str(tmp_path))
    files = checkpoint(spark.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_components_of_chain_star_and_random_graphs_across_partitions(
    spark, set_setting
):
    set_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rng = random.Random(1)
    chain = rng.sample(range(-200, 200), 400)
    edges = [*zip(chain, chain[1:]), *((1400, leaf) for leaf in range(1000, 1700))]
    edges += [
        (rng.randrange(5000, 5300), rng.randrange(5000, 5300)) for _ in range(200)
    ]
    edges += [*edges[:9], (9999, 9999)]
    expected_components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        make_table(spark, edges, node=pa.int64(), parent=pa.int64())
    )
    assert sort_rows(components_df) == sort_rows(
        (node, root) for node, root in expected_components.items() if node != root
    )
