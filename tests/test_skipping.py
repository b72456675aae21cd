"""Data skipping tests: searches and filters should scan only a small part of the stored archive."""

import random
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from outagelens.cli import main
from outagelens.jobs import archive, search
from outagelens.operators import drilldown
from outagelens.operators.prepare import prepare_permits
from outagelens.operators.selection import Selection, apply_selection
from outagelens.plans.joins import filter_by_values
from tests.support.compare import get_physical_plan, collect_sorted_rows
from tests.support.tables import create_df, make_permit, make_trip

MATCH_COLUMNS = ("view_id", "report", "source_file", "source_row", "first_match")


def create_views_df(spark, search_texts):
    view_names = list(drilldown.VIEW_PREDICATES)
    rows = (
        (n, view_names[n % len(view_names)], text)
        for n, text in enumerate(search_texts)
    )
    columns = ("view_id", "view_name", "search_text")
    return create_df(spark, "saved_views", [dict(zip(columns, row)) for row in rows])


def test_indexed_search_matches_full_scan_for_random_text(spark, output):
    rng = random.Random(0)
    alphabet = [
        *"abcdeABC %_.*\\\nÉéßİıΣςσ猫",
        "\N{GRINNING FACE}",
        "\N{DESERET CAPITAL LETTER EW}",
    ]

    def make_text(max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    def make_cells(n):
        return {
            "source_file": f"{n % 9}.xlsx",
            "status": rng.choice(["LIVE", "ISSUED", None]),
        }

    permits = [
        make_permit(n, work_description=make_text(12), **make_cells(n))
        for n in range(150)
    ]
    permits.append(make_permit(200, work_description="x" * 30_000 + "the end"))
    trips = [
        make_trip(n, remarks=make_text(12), feeder_name=make_text(3), **make_cells(n))
        for n in range(150)
    ]
    raw_dfs = create_df(spark, "permit_rows", permits * 2), create_df(
        spark, "trip_rows", trips
    )
    indexed_texts = [
        row.get("remarks") or row["work_description"]
        for row in permits[:60] + trips[:60]
    ]
    search_texts = [
        "THE END",
        None,
        "",
        *(text[1:6] for text in indexed_texts),
        *(make_text(3) for _ in range(120)),
    ]

    snapshot = search.index_archive(*raw_dfs, output).published()
    full_scan_df = drilldown.drill_down(
        drilldown.prepare_archive_records(*raw_dfs),
        create_views_df(spark, search_texts),
    )
    matches_df = search.search_archive(snapshot, create_views_df(spark, search_texts))
    assert collect_sorted_rows(matches_df, *MATCH_COLUMNS) == collect_sorted_rows(
        drilldown.search_rows(full_scan_df), *MATCH_COLUMNS
    )


def test_search_reads_only_candidate_exports(spark, output, capsys):
    def index_permits(day, *descriptions):
        rows = [
            make_permit(
                n,
                source_file=f"{day}/{n}",
                report_date=date(2024, 4, day),
                work_description=description,
            )
            for n, description in enumerate(descriptions)
        ]
        raw_dfs = create_df(spark, "permit_rows", rows), create_df(
            spark, "trip_rows", []
        )
        return search.index_archive(*raw_dfs, output)

    index_permits(3, "tree felling", "oil top-up")
    index_permits(4, "tree felling", "street lamp", "cable joint")
    store = index_permits(3, "Tree trimming", "reed on a trestle")
    views_df = create_views_df(spark, ["tree ", "j", "zz"])
    candidates_df = search.find_candidate_exports(store.read("trigrams"), views_df)
    assert collect_sorted_rows(candidates_df, "view_id") == [(0,), (0,), (1,)]

    # Corrupt the non-candidate files so that the search fails if it reads any of them.
    candidate_partitions = {
        f"export={export_id}"
        for view_id, export_id in collect_sorted_rows(candidates_df)
        if view_id == 0
    }
    for file in Path(output, "records").rglob("part-*"):
        if file.parent.name not in candidate_partitions:
            file.write_bytes(b"spoilt")
    main(["find_records", output, "ptw_all", "TREE "])
    stdout = capsys.readouterr().out
    assert stdout.count("tree felling") == stdout.count("Tree trimming") == 1


@pytest.mark.parametrize("max_values", [3, 2])
def test_filter_by_values_falls_back_to_join_above_limit(spark, max_values):
    filtered_df = filter_by_values(
        spark.range(100), spark.range(10, 40, 10), "id", max_values
    )
    assert ("Join" in get_physical_plan(filtered_df)) == (max_values == 2)
    assert collect_sorted_rows(filtered_df) == [(10,), (20,), (30,)]


def count_scanned_rows(df):
    """Execute the query and return the number of rows its Parquet scans emit before row-level filtering."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        elif name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [children.apply(index) for index in range(children.size())]
    return total


@pytest.mark.parametrize("divisions", [40, 59_960])
def test_division_filter_skips_most_row_groups(spark, output, divisions):
    column_exprs = {
        "source_row": explode(sequence(lit(1), lit(60_000))),
        "record_no": F.expr("md5(string(source_row))"),
        "circle_name": F.expr("'circle ' || source_row % 8"),
        "division_name": F.expr(f"'division ' || source_row % {divisions}"),
        "isolation_type": F.expr("'type ' || source_row % 7"),
    }
    raw_df = create_df(spark, "permit_rows", [make_permit(1)]).coalesce(1)
    for name, expr in column_exprs.items():
        raw_df = raw_df.withColumn(name, expr)
    stored_df = archive.load_permits(raw_df, output, row_group_bytes=50_000).read(
        "permits"
    )
    (file,) = Path(output, "permits").rglob("part-*")
    column_chunks = duckdb.sql(
        f"FROM parquet_metadata('{file}') WHERE path_in_schema = 'division'"
    )
    ((num_row_groups, num_bloom_filters),) = column_chunks.aggregate(
        "count(*), count(bloom_filter_offset)"
    ).fetchall()
    assert num_row_groups > 50 and num_bloom_filters == (
        0 if divisions == 40 else num_row_groups
    )

    for selection in (
        Selection(None, "division 17"),
        Selection("circle 1", "division 17", "type 3"),
    ):
        filtered_df = apply_selection(stored_df, selection)
        assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
            apply_selection(prepare_permits(raw_df), selection)
        )
        assert 0 < count_scanned_rows(filtered_df) < 0.06 * 60_000
    assert (
        count_scanned_rows(
            apply_selection(stored_df, Selection(division="division 17a"))
        )
        == 0
    )


def test_search_distinguishes_exports_that_share_a_partition(
    spark, output, monkeypatch
):
    monkeypatch.setattr(search, "_BYTES_PER_STEP", 500)
    rows = [
        make_permit(
            n, source_file=f"{n // 3}.xlsx", work_description=f"pole <{n // 3}>"
        )
        for n in range(300)
    ]
    raw_dfs = create_df(spark, "permit_rows", rows), create_df(spark, "trip_rows", [])
    snapshot = search.index_archive(*raw_dfs, output).published()
    assert len(list(Path(output, "records").rglob("part-*"))) == 8
    views_df = create_views_df(spark, ["<42>"])
    assert (
        search.find_candidate_exports(snapshot.read("trigrams"), views_df).count() == 1
    )
    assert collect_sorted_rows(
        search.search_archive(snapshot, views_df), "source_row"
    ) == [(126,), (127,), (128,)]
