"""Tests that the CLI dispatches to queries and landing directory jobs."""

from outagelens.cli import main
from outagelens.jobs.refresh import dashboard_store, get_published_kpis
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    PERMIT_HEADERS,
    TRIP_HEADERS,
    make_permit,
    permit_cells,
    write_tables,
)
from tests.support.xlsx_files import build_workbook


def test_passes_options_to_query(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path / "in", permit_rows=[make_permit(1, circle_name="A"), make_permit(2)]
    )
    main(["kpi_summary", data_dir, "--circle", "A", "--save", output])
    assert collect_sorted_rows(spark.read.parquet(output), "total_permits") == [(1,)]


def test_show_records_filters_by_search_text(spark, tmp_path, capsys):
    rows = [
        make_permit(1, work_description="tree trimming"),
        make_permit(2, work_description="oil top-up"),
    ]
    main(
        [
            "show_records",
            write_tables(tmp_path, permit_rows=rows),
            "ptw_all",
            "--search",
            "TREE",
        ]
    )
    stdout = capsys.readouterr().out
    assert "tree trimming" in stdout and "oil top-up" not in stdout


def test_follow_landing_publishes_only_after_both_reports_arrive(
    spark, tmp_path, output
):
    def ingest_report(report, *rows):
        partition_dir = (
            tmp_path
            / f"landing zone/feed=1/report_date=2024-04-03/run_id=5/report={report}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "export.xlsx").write_bytes(build_workbook(*rows))
        main(["follow_landing", str(tmp_path / "landing zone"), output])
        return collect_sorted_rows(
            get_published_kpis(dashboard_store(spark, output)), "run_id", "live_permits"
        )

    assert ingest_report("permit", PERMIT_HEADERS, permit_cells("A")) == []
    assert ingest_report("trip", TRIP_HEADERS) == [(5, 1)]
