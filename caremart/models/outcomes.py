"""Outcome prediction. Each query trains and saves a model, then reloads it to score every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.models import features
from caremart.models.training import Predictor
from caremart.scratch import materialize_with_metrics
from caremart.sources.tables import Sources
from caremart.storage.warehouse import Warehouse

_FIRST_DAY_FEATURES = (
    features.FIRST_DAY_NUMERIC_FEATURES,
    features.FIRST_DAY_CATEGORICAL_FEATURES,
)
_DISCHARGE_FEATURES = (
    features.DISCHARGE_NUMERIC_FEATURES,
    features.DISCHARGE_CATEGORICAL_FEATURES,
)

ICU_MORTALITY = Predictor("icu_mortality", *_FIRST_DAY_FEATURES, is_binary=True)
ICU_STAY_LENGTH = Predictor("icu_stay_length", *_FIRST_DAY_FEATURES, is_binary=False)
READMISSION = Predictor("readmission", *_DISCHARGE_FEATURES, is_binary=True)

# Split by patient so that no patient appears in both the training and test sets.
_TEST_SPLIT_MODULUS = 5
_FIRST_DAY_HOURS = 24.0


def predict_icu_mortality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict in-hospital mortality risk for each ICU stay from first-day features."""
    stays = features.build_first_day_features(Sources(spark, source_dir))
    labelled_stays = stays.filter("hospital_expire_flag IN (0, 1)")
    scored = _train_and_score(
        ICU_MORTALITY, labelled_stays, "icu_stay_id", "hospital_expire_flag"
    )
    return scored.withColumnRenamed("prediction", "risk")


def predict_readmission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict 30-day readmission risk for each discharge from features available at that time."""
    discharges = features.build_discharge_features(Sources(spark, source_dir))
    scored = _train_and_score(READMISSION, discharges, "hadm_id", "readmitted")
    return scored.withColumnRenamed("prediction", "risk")


def predict_icu_stay_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict length of stay in hours for ICU stays longer than one day, for bed planning."""
    stays = features.build_first_day_features(Sources(spark, source_dir))
    multi_day_stays = stays.filter(F.col("actual_hours") > _FIRST_DAY_HOURS)
    return (
        _train_and_score(
            ICU_STAY_LENGTH, multi_day_stays, "icu_stay_id", "actual_hours"
        )
        .withColumn("prediction", F.greatest("prediction", F.lit(_FIRST_DAY_HOURS)))
        .withColumnsRenamed({"label": "actual_hours", "prediction": "predicted_hours"})
    )


def _train_and_score(
    predictor: Predictor, rows: DataFrame, key: str, label_column: str
) -> DataFrame:
    examples, metrics = materialize_with_metrics(
        rows.select(
            key,
            "subject_id",
            (F.col("subject_id") % _TEST_SPLIT_MODULUS == 0).alias("is_test"),
            F.col(label_column).alias("label"),
            *predictor.numbers,
            *predictor.categories,
        ),
        training_rows="count_if(NOT is_test)",
    )
    if metrics["training_rows"]:
        warehouse = Warehouse.in_scratch(rows.sparkSession)
        predictor.train(warehouse, examples.filter("NOT is_test"))
        scored = predictor.score(warehouse, examples)
        predictor.report_quality(warehouse, scored.filter("is_test"))
    else:
        # Without training data, assume both outcomes are equally likely.
        scored = examples.withColumn("prediction", F.lit(0.5))
    return scored.select(key, "subject_id", "is_test", "label", "prediction")
