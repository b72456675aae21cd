"""Graph-based linkage of substation spellings, backfeed feeders and permit chains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct, trim, upper

from outagelens.functions.hashing import digest
from outagelens.functions.text import is_non_empty
from outagelens.plans.graphs import connected_components, find_roots
from outagelens.plans.grouping import sorted_aggregate
from outagelens.plans.joins import join_aggregates
from outagelens.plans.reuse import materialize
from outagelens.reports import SOURCE_ORDER_COLUMNS
from outagelens.session import get_parallelism


def substation_spelling_groups(outages: DataFrame) -> DataFrame:
    """Cluster each division's substation spellings transitively by an edit distance of one.

    Case and surrounding spaces are ignored. ``canonical`` is the cluster's most frequent spelling.
    """
    spellings = materialize(
        outages.filter(is_non_empty("division") & is_non_empty("substation"))
        .groupBy("division", "substation")
        .agg(count("*").alias("n"))
        .withColumn("folded", upper(trim("substation")))
        .withColumn("node", expr("unhex(sha2(to_json(array(division, folded)), 256))"))
    )
    names = spellings.select("node", "division", "folded")
    components = connected_components(spellings, _build_single_edit_edges(names))
    component_stats = components.groupBy("component").agg(
        min_by("substation", struct(-col("n"), "substation")).alias("canonical"),
        count("*").alias("spellings"),
        F.sum("n").alias("group_n"),
    )
    return join_aggregates(components, component_stats, ["component"]).select(
        "division", "substation", "n", "canonical", "spellings", "group_n"
    )


def _build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build enough edges to connect all names in a division that are one edit apart.

    Each name is expanded into wildcard patterns by replacing a character or inserting a wildcard.
    Two names are within one edit if and only if they share a pattern, so no pairwise comparison is
    needed: each name is linked to the minimum node for its pattern. A pattern matches at most one
    name per character of the alphabet.
    """
    remainder_sql = "concat(left(folded, gap), substr(folded, gap + 1 + covered))"
    patterns = (
        names.repartition(get_parallelism(names.sparkSession), "node")
        .distinct()
        .withColumn("covered", expr("explode(array(0, 1))"))
        .filter("covered <= length(folded)")
        .withColumn("gap", expr("explode(sequence(0, length(folded) - covered))"))
        .withColumn("rest", expr(remainder_sql))
        .select(
            col("node").alias("a"), digest("division", "gap", "rest").alias("pattern")
        )
    )
    pattern_window = Window.partitionBy("pattern.high", "pattern.low")
    return patterns.select("a", F.min("a").over(pattern_window).alias("b"))


def backfeed_groups(raw_permits: DataFrame) -> DataFrame:
    """Group feeders that backfeed each other during work, directly or transitively.

    ``group_feeder`` is the group's minimum name, and ``neighbours`` counts directly linked feeders.
    """
    edges = materialize(
        raw_permits.selectExpr(
            "nullif(feeder_name, '') AS a", "nullif(backfeed_feeder, '') AS b"
        )
        .selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .filter("a IS NOT NULL")
        .distinct()
    )
    feeders = edges.groupBy(col("a").alias("node")).agg(
        expr("count_if(a != b) AS neighbours")
    )
    components = connected_components(feeders, edges)
    component_sizes = components.groupBy("component").agg(
        count("*").alias("group_size")
    )
    return join_aggregates(components, component_sizes, ["component"]).selectExpr(
        "node AS feeder", "component AS group_feeder", "group_size", "neighbours"
    )


def permit_chains(raw_permits: DataFrame) -> DataFrame:
    """Resolve each permit to the root permit of its continuation chain.

    The parent comes from a permit's latest row. ``loops`` is true if the chain reaches a cycle.
    """
    parent = F.max(struct(*SOURCE_ORDER_COLUMNS, "previous_record_no"))[
        "previous_record_no"
    ]
    keyed_rows = raw_permits.filter(is_non_empty("record_no")).withColumnRenamed(
        "record_no", "node"
    )
    permits = materialize(
        sorted_aggregate(keyed_rows, ["node"], parent.alias("parent"))
    )
    child_permits = permits.join(
        permits.selectExpr("node AS parent"), "parent", "left_semi"
    )
    roots = find_roots(child_permits).withColumn("continues", lit(True))
    return permits.join(roots, "node", "left").selectExpr(
        "node AS record_no",
        "if(continues, root, node) AS root_record_no",
        "if(continues, depth, 0) AS depth",
        "continues IS TRUE AND root IS NULL AS loops",
    )
