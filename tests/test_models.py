"""Tests for the ML models, with predictions evaluated on held-out patients."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from caremart.catalog import discover_queries
from caremart.models import features, profiles
from caremart.models.training import Predictor
from caremart.sources.tables import Sources
from caremart.specs import build_spec_sql
from caremart.storage.warehouse import Warehouse
from tests.support import at, collect_sorted_rows, fetch_duckdb_rows, write_sources

# The rows that each model must score, as (row ID, patient ID, label).
_STAYS_JOIN_SQL = (
    "icu_stays s JOIN patients USING (subject_id) JOIN admissions USING (hadm_id)"
)
EXAMPLE_QUERIES = {
    "predict_icu_mortality": f"""SELECT icu_stay_id, s.subject_id, hospital_expire_flag
        FROM {_STAYS_JOIN_SQL} WHERE hospital_expire_flag IN (0, 1)""",
    "predict_icu_stay_length": f"""SELECT icu_stay_id, s.subject_id,
        date_diff('hour', in_time, out_time) AS hours FROM {_STAYS_JOIN_SQL} WHERE hours > 24""",
    "predict_readmission": f"""SELECT hadm_id, subject_id, is_readmitted::INT
        FROM ({build_spec_sql("counted_admissions")}) WHERE NOT has_died""",
}

LAB_RANKS_SQL = """
    WITH results AS (
        SELECT * FROM lab_events JOIN admissions ON hadm_id = admission_id WHERE value_num NOT NULL
    ), tests AS (
        SELECT item_id FROM results GROUP BY ALL ORDER BY count(*) DESC, item_id LIMIT 8
    )
    SELECT hadm_id, item_id,
        (rank() OVER (PARTITION BY item_id ORDER BY median(value_num)) - 1)
            / count(*) OVER (PARTITION BY item_id)
    FROM results JOIN tests USING (item_id)
    GROUP BY hadm_id, item_id
"""


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


@pytest.fixture(scope="module")
def folders(sample_data, awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "sample": str(sample_data / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def scored(start_cases, spark, folders):
    def collect_predictions(data: str, name: str) -> pd.DataFrame:
        rows = collect_sorted_rows(discover_queries()[name](spark, folders[data]))
        return pd.DataFrame(
            rows, columns=["id", "subject_id", "is_test", "label", "prediction"]
        )

    return start_cases(
        test_every_row_is_scored_and_held_out_ones_are_scored_well, collect_predictions
    )


@pytest.mark.parametrize("name", EXAMPLE_QUERIES)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_every_row_is_scored_and_held_out_ones_are_scored_well(
    scored, folders, data, name
):
    scored_pdf = scored[data, name].result()
    is_regression = name == "predict_icu_stay_length"
    examples = list(scored_pdf[["id", "subject_id", "label"]].itertuples(index=False))
    assert examples == sorted(fetch_duckdb_rows(EXAMPLE_QUERIES[name], folders[data]))
    assert (scored_pdf.is_test == (scored_pdf.subject_id % 5 == 0)).all()
    assert scored_pdf.prediction.between(
        *((24, 1e6) if is_regression else (0, 1))
    ).all()
    if data != "sample":
        return

    test_pdf = scored_pdf[scored_pdf.is_test]
    train_pdf = scored_pdf[~scored_pdf.is_test]
    if is_regression:
        mse = ((test_pdf.prediction - test_pdf.label) ** 2).mean()
        assert mse < ((train_pdf.label.mean() - test_pdf.label) ** 2).mean()
    else:
        assert area_under_roc(test_pdf.label, test_pdf.prediction) >= 0.65
        assert test_pdf.prediction.mean() == pytest.approx(
            test_pdf.label.mean(), abs=0.05
        )


@pytest.mark.parametrize("name", [*EXAMPLE_QUERIES, "cluster_admissions_by_labs"])
def test_model_handles_single_example_with_missing_values(spark, tmp_path, name):
    source_dir = write_sources(
        tmp_path,
        patients=[{}],
        admissions=[{"hospital_expire_flag": 0}],
        icu_stays=[{"out_time": at("01-03")}],
        lab_events=[{"admission_id": 1, "value_num": 1.0}],
    )
    ((*_, prediction),) = collect_sorted_rows(
        discover_queries()[name](spark, source_dir)
    )
    assert prediction == (48 if name == "predict_icu_stay_length" else 0)


def test_first_icu_day_features_do_not_leak_future_data(spark, tmp_path):
    in_time = at("03-01 10:00")
    cutoff = at("03-02 10:00")
    before_cutoff = cutoff - timedelta(microseconds=1)
    id_cols = ("subject_id", "patient_id", "hadm_id", "icu_stay_id")
    end_times = dict.fromkeys(
        ("out_time", "disch_time", "end_time", "dod"), at("04-01")
    )
    survivor = dict.fromkeys(id_cols, 1)
    deceased = dict.fromkeys(id_cols, 2) | end_times | {"hospital_expire_flag": 1}
    events = [(survivor, before_cutoff), (deceased, before_cutoff), (deceased, cutoff)]
    source_dir = write_sources(
        tmp_path,
        patients=[survivor, deceased],
        admissions=[survivor, deceased],
        icu_stays=[patient | {"in_time": in_time} for patient in (survivor, deceased)],
        lab_events=[patient | {"chart_time": time} for patient, time in events],
        icu_events=[patient | {"event_time": time} for patient, time in events],
    )
    feature_cols = (
        *features.FIRST_DAY_NUMERIC_FEATURES,
        *features.FIRST_DAY_CATEGORICAL_FEATURES,
        "results",
        "events",
    )
    first_row, second_row = collect_sorted_rows(
        features.build_first_day_features(Sources(spark, source_dir)), *feature_cols
    )
    assert first_row == second_row
    assert first_row[-2:] == (1, 1)


def test_readmission_changes_label_but_not_discharge_features(spark, tmp_path):
    admissions = [
        {
            "subject_id": subject_id,
            "hadm_id": hadm_id,
            "admit_time": at(day),
            "disch_time": at(day),
        }
        for subject_id, hadm_id, day in (
            (1, 1, "01-01"),
            (2, 2, "01-01"),
            (2, 3, "01-09"),
        )
    ]
    patients = [{"subject_id": 1}, {"subject_id": 2, "dod": at("02-01")}]
    source_dir = write_sources(tmp_path, patients=patients, admissions=admissions)
    discharges_df = features.build_discharge_features(Sources(spark, source_dir)).where(
        "hadm_id < 3"
    )
    feature_cols = (
        *features.DISCHARGE_NUMERIC_FEATURES,
        *features.DISCHARGE_CATEGORICAL_FEATURES,
    )
    not_readmitted, readmitted = collect_sorted_rows(
        discharges_df, "readmitted", *feature_cols
    )
    assert (not_readmitted[0], readmitted[0]) == (0, 1)
    assert not_readmitted[1:] == readmitted[1:]


def test_saved_model_scores_unseen_categories_and_persists_metrics(spark, warehouse):
    predictor = Predictor("toy", ["x"], ["kind"], is_binary=True)
    df = spark.range(200, numPartitions=1).selectExpr(
        "id x", "'a' kind", "int(id > 99) label"
    )
    with pytest.raises(LookupError):
        predictor.score(warehouse, df)
    predictor.train(warehouse, df)

    reopened = Warehouse(spark, warehouse.root)
    predictor.report_quality(
        reopened, predictor.score(reopened, df.replace("a", "unseen"))
    )
    metrics = dict(collect_sorted_rows(reopened.read(predictor.quality_table)))
    assert (metrics["test_rows"], metrics["area_under_roc"]) == (200, pytest.approx(1))


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_admissions_are_close_to_their_cluster_centroid(
    spark, warehouse, folders, data
):
    lab_ranks_pdf = pd.DataFrame(fetch_duckdb_rows(LAB_RANKS_SQL, folders[data]))
    rank_matrix = lab_ranks_pdf.pivot(index=0, columns=1, values=2)
    clusters_df = profiles.cluster_admissions(Sources(spark, folders[data]), warehouse)
    clusters_pdf = clusters_df.toPandas().set_index("hadm_id").sort_index()
    assert clusters_pdf.tests_present.to_dict() == rank_matrix.count(axis=1).to_dict()

    points = rank_matrix.fillna(0.5)
    centroids = points.groupby(clusters_pdf.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), clusters_pdf.cluster_id]
    assert len(centroids) == warehouse.read(profiles.CLUSTER_CENTRES).count() == 6
    assert np.abs(clusters_pdf.distance - assigned_distances).max() < 1e-6
    assert (distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.65 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_empty_input_returns_no_rows(spark, empty_dir):
    assert profiles.cluster_admissions_by_labs(spark, empty_dir).isEmpty()
