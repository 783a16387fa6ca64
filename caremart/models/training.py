"""Train models, save them with their test metrics, and score data with the saved models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.operators.relational import create_literal_df
from caremart.storage.table import Table
from caremart.storage.warehouse import Warehouse

_CATEGORY_HASH_BUCKETS = 256
_REGULARISATION = 0.01

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Predictor:
    """A linear model that predicts the `label` column.

    Attributes:
        numbers: Numeric or boolean feature columns. Must not contain nulls.
        categories: Categorical feature columns. Hashed, so unseen values need no special handling.
        is_binary: Whether the label is 0 or 1, in which case the prediction is a probability.
    """

    name: str
    numbers: Sequence[str]
    categories: Sequence[str]
    is_binary: bool

    @property
    def quality_table(self) -> Table:
        """The current model's test metrics table. Its `mark` holds the model's relative path."""
        return Table(f"model_{self.name}", {"measure": "string", "value": "double"})

    def train(self, warehouse: Warehouse, training_data: DataFrame) -> None:
        """Fit a model and save it as the current version."""
        with warehouse.load(self.quality_table, "TRAIN") as load:
            load.mark = f"{self.quality_table.name}/model-{uuid4().hex}"
            self._pipeline().fit(training_data).save(f"{warehouse.root}/{load.mark}")

    def score(self, warehouse: Warehouse, rows: DataFrame) -> DataFrame:
        """Add a `prediction` column using the saved model."""
        model_path = warehouse.state(self.quality_table).mark
        if model_path is None:
            raise LookupError(
                f"No {self.name} model has been trained in {warehouse.root}"
            )
        model = PipelineModel.load(f"{warehouse.root}/{model_path}")
        prediction = (
            vector_to_array("probability")[1] if self.is_binary else F.col("prediction")
        )
        return model.transform(rows).select(
            *rows.columns, prediction.alias("prediction")
        )

    def report_quality(self, warehouse: Warehouse, test_predictions: DataFrame) -> None:
        """Log and save evaluation metrics for the scored test set."""
        metric_exprs = alias_columns(
            test_rows="double(count(*))",
            mean_label="avg(label)",
            label_variance="var_pop(label)",
            mean_prediction="avg(prediction)",
            mean_squared_error="avg(pow(prediction - label, 2))",
        )
        metrics = test_predictions.agg(*metric_exprs).first().asDict()
        if self.is_binary and metrics["label_variance"]:
            evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction")
            metrics["area_under_roc"] = evaluator.evaluate(test_predictions)
        _log.info("Test quality of %s: %s", self.name, metrics)
        with warehouse.load(self.quality_table, "EVALUATE") as load:
            rows = [
                {"measure": name, "value": value} for name, value in metrics.items()
            ]
            load.replace(create_literal_df(warehouse.spark, rows))

    def _pipeline(self) -> Pipeline:
        hasher = FeatureHasher(
            inputCols=list(self.categories),
            outputCol="categories",
            numFeatures=_CATEGORY_HASH_BUCKETS,
        )
        assembler = VectorAssembler(
            inputCols=[*self.numbers, "categories"], outputCol="features"
        )
        if self.is_binary:
            estimator = LogisticRegression(
                family="binomial", regParam=_REGULARISATION, tol=1e-4
            )
        else:
            estimator = LinearRegression(regParam=_REGULARISATION)
        return Pipeline(stages=[hasher, assembler, estimator])
