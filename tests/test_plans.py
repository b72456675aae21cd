"""Test that skew-resistant query plans match simple single-machine implementations."""

import random
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr

from outagelens.plans.graphs import connected_components, find_roots
from outagelens.plans.ranking import top_k
from outagelens.plans.reuse import (
    materialize,
    materialize_all,
    get_checkpoint_dir,
    temporary_steps,
)
from outagelens.plans.running import with_running_aggregates
from outagelens.sources.folders import Folder
from tests.support.compare import collect_sorted_rows


def test_running_aggregates_carry_across_blocks(spark):
    values = random.Random(1).choices(range(-50, 50), k=200)
    df = spark.createDataFrame(
        [
            (key, position, value)
            for key in ("a", None)
            for position, value in enumerate(values)
        ],
        "key string, at int, value int",
    )
    result_df = with_running_aggregates(
        df,
        by=["key"],
        block=expr("at div 7"),
        order=["at"],
        sums={"total": col("value")},
        maxima={"most": col("value")},
        inclusive=False,
    )
    expected_rows = list(
        zip(range(200), [None, *accumulate(values)], [None, *accumulate(values, max)])
    )
    assert collect_sorted_rows(result_df, "at", "total", "most") == [
        row for row in expected_rows for _ in range(2)
    ]


def test_top_k_ranks_across_all_partitions(spark):
    df = spark.range(1000, numPartitions=70).selectExpr(
        "if(id < 2, 'few', 'many') AS key", "id"
    )
    assert collect_sorted_rows(
        top_k(df, ["key"], [-col("id")], 3), "key", "rank", "id"
    ) == [
        ("few", 1, 1),
        ("few", 2, 0),
        ("many", 1, 999),
        ("many", 2, 998),
        ("many", 3, 997),
    ]


def test_connected_components_handles_long_paths_and_high_degree_nodes(spark):
    path = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 700),
    ]
    nodes = {node for edge in edges for node in edge}
    components_df = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node int"),
        spark.createDataFrame(edges, "a int, b int"),
    )
    assert dict(components_df.collect()) == {
        n: 0 if n < 300 else 700 if n == 700 else 400 for n in nodes
    }


def test_find_roots_resolves_deep_chains_and_returns_null_for_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(1, 301)]
    cyclic_edges = [
        (500, 500),
        (601, 602),
        (602, 603),
        (603, 601),
        (604, 601),
        (605, 604),
    ]
    roots_df = find_roots(
        spark.createDataFrame(chain_edges + cyclic_edges, "node int, parent int")
    )
    assert collect_sorted_rows(roots_df) == [
        *((node, 0, node) for node, _ in chain_edges),
        *((node, None, None) for node, _ in cyclic_edges),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_steps_deletes_only_tables_materialized_in_scope(spark):
    def exists(df):
        directory, filename = df.inputFiles()[0].rsplit("/", 1)
        return Folder(spark, directory).has(filename)

    retained_df = materialize(spark.range(3))
    with temporary_steps():
        temporary_dfs = materialize_all(retained_df, spark.range(4))
        assert all(map(exists, temporary_dfs))
    assert exists(retained_df) and not any(map(exists, temporary_dfs))


def test_checkpoint_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
