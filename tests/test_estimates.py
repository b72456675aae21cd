"""Test that sketches stay within error bounds and models beat baselines on held-out days."""

import math
from collections import Counter
from datetime import date
from itertools import product
from statistics import fmean

import numpy as np
import pytest

from outagelens.jobs.clusters import open_cluster_store
from outagelens.models.forecast import forecast_permit_volume
from outagelens.models.profiles import cluster_profiles
from outagelens.models.themes import trip_remark_topics
from outagelens.operators.sketches import approx_busy_substations
from outagelens.queries import estimates
from tests.support import awkward
from tests.support.compare import assert_same_table, collect_sorted_rows
from tests.support.tables import create_df, make_permit, make_trip, write_tables

BEFORE_CUTOFF_FILTER = "report_date < DATE '2024-04-01'"
EDGE_CASE_CUTOFF = date(2024, 3, 11)


@pytest.fixture
def sample(expected):
    return expected["sample"]


def mean_log_error(pairs):
    return fmean(
        abs(math.log(predicted / actual))
        for predicted, actual in pairs
        if (actual or 0) > 0
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_approx_percentiles_are_within_rank_tolerance(spark, data_dirs, expected, data):
    actual_rows = collect_sorted_rows(
        estimates.approx_duration_percentiles(spark, data_dirs[data])
    )
    durations_sql = """SELECT substation, list(duration_min) FROM labelled_outages
                WHERE duration_min IS NOT NULL GROUP BY ROLLUP (substation) HAVING count(*) > 0"""
    durations = dict(expected[data].rows(durations_sql, "labelled_outages"))
    assert {row[0]: row[1] for row in actual_rows} == {
        name: len(d) for name, d in durations.items()
    }
    for name, n, *percentiles in actual_rows:
        for p, estimate in zip((0.5, 0.9, 0.99), percentiles):
            offsets = np.round(np.array(durations[name]) - estimate, 9)
            assert 0 in offsets
            assert (offsets <= 0).sum() >= (p - 0.005) * n - 1
            assert (offsets < 0).sum() <= (p + 0.005) * n + 1


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_approx_distinct_feeders_are_within_five_percent(
    spark, data_dirs, expected, data
):
    actual_rows = collect_sorted_rows(
        estimates.approx_distinct_feeders(spark, data_dirs[data])
    )
    expected_rows = expected[data].rows(
        """SELECT circle, date_trunc('week', report_date)::DATE AS week, count(*),
               count(DISTINCT feeder)
           FROM labelled_outages WHERE feeder <> '' GROUP BY CUBE (circle, week)
           HAVING count(*) > 0 ORDER BY ALL NULLS FIRST""",
        "labelled_outages",
    )
    assert actual_rows == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in expected_rows
    ]


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_approx_busy_substations_match_exact_counts(spark, data_dirs, expected, data):
    expected_rows = expected[data].rows(
        """SELECT substation, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total
           FROM labelled_outages WHERE report = 'permit' GROUP BY substation
           QUALIFY 100 * n >= total ORDER BY ALL""",
        "labelled_outages",
    )
    assert (
        collect_sorted_rows(estimates.approx_busy_substations(spark, data_dirs[data]))
        == expected_rows
    )


def test_busy_substations_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 100 = 0 THEN 'BUSY' WHEN id % 125 = 1 THEN 'NEARLY' ELSE string(id) END"
    permits_df = spark.range(500_000, numPartitions=7).selectExpr(
        f"{name_expr} AS substation"
    )
    actual_rows = collect_sorted_rows(approx_busy_substations(permits_df))
    assert actual_rows == [("BUSY", pytest.approx(5000, abs=500), 500_000)]


def test_duration_model_beats_median_baseline(spark, data_dirs, sample):
    predictions = estimates.trip_duration_model(spark, data_dirs["sample"]).collect()
    ((median, holdout_count),) = sample.rows(
        f"""SELECT median(duration_min) FILTER ({BEFORE_CUTOFF_FILTER} AND duration_min > 0),
                count(*) FILTER (NOT {BEFORE_CUTOFF_FILTER}) FROM prepare_trips""",
        "prepare_trips",
    )
    assert len(predictions) == holdout_count
    error = mean_log_error((row.predicted_min, row.actual_min) for row in predictions)
    assert error <= 0.7 * mean_log_error(
        (median, row.actual_min) for row in predictions
    )


def test_load_model_beats_per_consumer_baseline(spark, data_dirs, sample):
    predictions = estimates.missing_load_model(spark, data_dirs["sample"]).collect()
    baseline = sample.rows(
        f"""SELECT consumers * median(load_mw / consumers) FILTER ({BEFORE_CUTOFF_FILTER} AND load_mw > 0) OVER (),
                load_mw
            FROM outages WHERE consumers > 0 QUALIFY NOT ({BEFORE_CUTOFF_FILTER} AND load_mw > 0)""",
        "outages",
    )
    assert len(predictions) == len(baseline)
    error = mean_log_error((row.predicted_mw, row.load_mw) for row in predictions)
    assert error <= 0.7 * mean_log_error(baseline)


def test_outage_type_model_beats_majority_class_and_is_calibrated(spark, data_dirs):
    predictions = estimates.outage_type_model(spark, data_dirs["sample"]).collect()
    labelled = [row for row in predictions if row.label]
    accuracy = fmean(row.predicted_type == row.label for row in labelled)
    assert (
        accuracy
        >= max(Counter(row.label for row in labelled).values()) / len(labelled) + 0.1
    )
    assert fmean(row.confidence for row in labelled) == pytest.approx(
        accuracy, abs=0.05
    )


def test_forecast_beats_division_daily_mean_baseline(spark, data_dirs, sample):
    forecasts = estimates.permit_volume_forecast(spark, data_dirs["sample"]).collect()
    mean_rows = sample.rows(
        f"""WITH past AS (FROM labelled_outages WHERE report = 'permit' AND {BEFORE_CUTOFF_FILTER})
            SELECT circle, division, count(*) / (SELECT count(DISTINCT report_date) FROM past)
            FROM past GROUP BY circle, division""",
        "labelled_outages",
    )
    mean_by_division = {row[:2]: row[2] for row in mean_rows}
    assert Counter(row[:2] for row in forecasts) == dict.fromkeys(mean_by_division, 14)
    error = sum((row.forecast - row.actual) ** 2 for row in forecasts)
    assert error <= 0.8 * sum(
        (mean_by_division[row[:2]] - row.actual) ** 2 for row in forecasts
    )


def test_forecast_is_robust_to_single_outlier_day(spark):
    days_df = spark.range(42).selectExpr(
        "date_sub(DATE '2024-03-31', int(id)) AS report_date", "id"
    )
    permits_df = days_df.selectExpr(
        "report_date",
        "'A' circle",
        "'B' division",
        "explode(sequence(1, if(id = 3, 5000, 100)))",
    )
    forecasts = collect_sorted_rows(
        forecast_permit_volume(permits_df, date(2024, 4, 1)), "forecast"
    )
    assert forecasts == [(pytest.approx(100, rel=0.15),)] * 14


def test_feeder_risk_model_beats_base_rate(spark, data_dirs, sample):
    risks = estimates.feeder_trip_risk(spark, data_dirs["sample"]).collect()
    assert sorted(row[:2] for row in risks) == sample.rows(
        """SELECT feeder, bool_or(report = 'trip' AND report_date >= DATE '2024-04-08') FROM outages
           WHERE feeder <> '' GROUP BY feeder HAVING min(report_date) < DATE '2024-04-08'
           ORDER BY feeder""",
        "outages",
    )
    base_rate = fmean(row.tripped for row in risks)
    assert fmean((row.risk - row.tripped) ** 2 for row in risks) <= 0.9 * base_rate * (
        1 - base_rate
    )


def test_clustering_beats_peak_quarter_of_day_baseline(
    spark, data_dirs, sample, output
):
    actual_rows = collect_sorted_rows(
        estimates.substation_profile_clusters(spark, data_dirs["sample"], output)
    )
    substation_hours = sample.rows(
        """SELECT substation, list(hour) FROM prepare_permits WHERE substation <> ''
           GROUP BY substation HAVING count(*) >= 20 ORDER BY substation""",
        "prepare_permits",
    )
    counts = np.array(
        [np.bincount(hours, minlength=24) for _, hours in substation_hours]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def get_centroid_distances(labels):
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in labels]
        )
        return np.linalg.norm(profiles - centroids, axis=1)

    clusters = np.array([row[2] for row in actual_rows])
    peak_quarters = counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    assert [row[:2] for row in actual_rows] == [
        (name, len(hours)) for name, hours in substation_hours
    ]
    assert [row[3] for row in actual_rows] == pytest.approx(
        get_centroid_distances(clusters)
    )
    assert (get_centroid_distances(clusters) ** 2).sum() <= (
        get_centroid_distances(peak_quarters) ** 2
    ).sum()
    sizes = collect_sorted_rows(
        open_cluster_store(spark, output).read("clusters"), "cluster", "size"
    )
    assert sizes == [
        (cluster_id, (clusters == cluster_id).sum()) for cluster_id in range(4)
    ]


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_cluster_count_is_min_of_four_and_distinct_profiles(spark, distinct):
    one_hot_profiles = [
        [float(hour == peak) for hour in range(24)] for peak in range(distinct)
    ]
    rows = [(str(i), 20, profile) for i, profile in enumerate(one_hot_profiles * 3)]
    profiles_df = spark.createDataFrame(
        rows, "substation string, permits long, profile array<double>"
    )
    assignments = collect_sorted_rows(
        cluster_profiles(profiles_df).select("cluster", "profile").distinct()
    )
    assert len(assignments) == distinct
    assert {cluster for cluster, _ in assignments} == set(range(min(distinct, 4)))


def test_topics_reflect_fault_causes_not_locations(spark, data_dirs, sample):
    topic_rows = estimates.trip_remark_topics(spark, data_dirs["sample"]).collect()
    causes = sample.rows(
        "SELECT source_file, source_row, cause FROM trip_rows WHERE cause <> ''"
    )
    cause_by_key = {row[:2]: row[2] for row in causes}
    assigned_rows = [row for row in topic_rows if row.topic is not None]
    pair_counts = Counter(
        (row.topic, cause_by_key[row[:2]])
        for row in assigned_rows
        if row[:2] in cause_by_key
    )
    top_cause_counts = {
        topic: n for (topic, _), n in reversed(pair_counts.most_common())
    }

    assert len(topic_rows) == sample.table("prepare_trips").num_rows
    assert len(assigned_rows) >= 0.85 * len(topic_rows)
    assert sum(top_cause_counts.values()) >= 0.7 * pair_counts.total()
    assert not any("canal" in row.topic_words for row in assigned_rows)


@pytest.mark.parametrize("wordings", [["tree fell"], ["tree fell", "cable cut"]])
def test_topic_count_does_not_exceed_distinct_remarks(spark, tmp_path, wordings):
    rows = [
        make_trip(n, remarks=text) for n, text in enumerate([*wordings * 3, "-", None])
    ]
    topics_df = estimates.trip_remark_topics(
        spark, write_tables(tmp_path, trip_rows=rows)
    )
    assert collect_sorted_rows(topics_df, "source_row", "typical_remark") == list(
        enumerate([*wordings * 3, None, None])
    )


# Synthetic words, each more frequent than the rare word that the next two tests depend on.
FILLER_WORDS = ["".join(letters) for letters in product("bcdfghjkl", repeat=4)]
FILLER_TEXTS = [" ".join(FILLER_WORDS[start::27]) for start in range(27)] * 4


def test_rare_word_in_large_vocabulary_determines_topic(spark):
    texts = [*(f"tree fell {text}" for text in FILLER_TEXTS), "monkey", "monkey"]
    rows = [make_trip(n, remarks=text, cause=text[:4]) for n, text in enumerate(texts)]
    rows += [
        make_trip(200 + n, remarks="cable cut", cause="DIGGING") for n in range(100)
    ]
    topics_df = trip_remark_topics(create_df(spark, "trip_rows", rows), themes=40)
    rare_word_df = topics_df.filter(f"source_row = {len(FILLER_TEXTS)}")
    assert collect_sorted_rows(rare_word_df, "topic_words", "typical_remark") == [
        ("monkey", "monkey")
    ]


def test_rare_word_in_large_vocabulary_determines_prediction(spark, tmp_path):
    examples = [(text, "PLANNED") for text in FILLER_TEXTS] + [
        ("monkey", "EMERGENCY")
    ] * 3
    examples += [(None, "PLANNED")] * 10 + [("monkey", None), (None, None)]
    rows = [
        make_permit(
            n, work_description=text, outage_type=label, report_date=date(2024, 3, 1)
        )
        for n, (text, label) in enumerate(examples)
    ]
    predictions_df = estimates.outage_type_model(
        spark, write_tables(tmp_path, permit_rows=rows)
    )
    assert [row.predicted_type for row in sorted(predictions_df.collect())] == [
        "EMERGENCY",
        "PLANNED",
    ]


def test_rejects_share_below_sketch_resolution(spark):
    with pytest.raises(ValueError, match="share"):
        approx_busy_substations(spark.range(1), share=1e-6)


PREDICTION_COLUMNS = {
    estimates.trip_duration_model: "predicted_min",
    estimates.missing_load_model: "predicted_mw",
    estimates.outage_type_model: "confidence",
    estimates.permit_volume_forecast: "forecast",
    estimates.feeder_trip_risk: "risk",
}


@pytest.mark.parametrize("model", PREDICTION_COLUMNS)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, data_dirs, tmp_path, model
):
    def perturb_holdout(rows):
        outcomes = {
            "load_mw": "77",
            "outage_type": "OTHER",
            "interruption_end_time": "1/1/2030",
        }
        holdout_rows = [row for row in rows if row["report_date"] >= EDGE_CASE_CUTOFF]
        perturbed_rows = [
            {**row, **outcomes, "feeder_name": "F2"} for row in holdout_rows
        ]
        return [row for row in rows if row not in holdout_rows] + [
            {**row, "report_date": EDGE_CASE_CUTOFF} for row in perturbed_rows
        ]

    def predict(data_dir):
        outcome_columns = ("actual_min", "load_mw", "label", "actual", "tripped")
        column = PREDICTION_COLUMNS[model]
        result_df = model(spark, data_dir, EDGE_CASE_CUTOFF).drop(*outcome_columns)
        return result_df.withColumn(column, result_df[column].cast("float")).toArrow()

    tables = {
        name: perturb_holdout(awkward.generate_tables()[name])
        for name in ("permit_rows", "trip_rows")
    }
    baseline = predict(data_dirs["awkward"])
    assert baseline.num_rows
    assert all(
        0 < value < math.inf
        for value in baseline[PREDICTION_COLUMNS[model]].to_pylist()
    )
    assert_same_table(predict(write_tables(tmp_path, **tables)), baseline)


@pytest.mark.parametrize("model", list(PREDICTION_COLUMNS)[:3])
@pytest.mark.parametrize("examples", [0, 1])
def test_prediction_requires_only_one_training_example(
    spark, tmp_path, model, examples
):
    cells = {"outage_type": "PLANNED", "no_of_cons_affected": "10", "load_mw": "1"}
    days = [date(2024, 4, 3), *[date(2024, 3, 1)] * examples]
    data_dir = write_tables(
        tmp_path,
        permit_rows=[
            make_permit(n, report_date=day, **cells) for n, day in enumerate(days)
        ],
        trip_rows=[
            make_trip(n, end="03/04/2024 10:01", report_date=day)
            for n, day in enumerate(days)
        ],
    )
    assert collect_sorted_rows(model(spark, data_dir), PREDICTION_COLUMNS[model]) == [
        (pytest.approx(1) if examples else None,)
    ]


@pytest.mark.parametrize(
    "model",
    [
        *PREDICTION_COLUMNS,
        estimates.substation_profile_clusters,
        estimates.trip_remark_topics,
    ],
)
def test_empty_input_returns_no_rows(spark, data_dirs, model):
    assert model(spark, data_dirs["empty"]).isEmpty()
