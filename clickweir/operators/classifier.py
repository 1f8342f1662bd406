"""Train, save and evaluate a binary classifier."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Classifier:
    """A saved logistic regression, or a constant ``base_rate`` if no model could be trained."""

    model_path: str | None
    base_rate: float = 0.5

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        feature_columns: Sequence[str],
        label_column: str,
        model_path: str,
    ) -> "Classifier":
        """Fit and save a model of the boolean ``label_column`` if both classes are present."""
        positives, negatives = _count_outcomes(train_df, label_column)
        if not positives or not negatives:
            return cls(None, base_rate=(positives + 1) / (positives + negatives + 2))
        assembler = VectorAssembler(
            inputCols=list(feature_columns), outputCol="features"
        )
        estimator = Pipeline(stages=[assembler, LogisticRegression(regParam=0.01)])
        estimator.fit(_get_labelled_rows(train_df, label_column)).save(model_path)
        return cls(model_path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of the positive class."""
        if self.model_path is None:
            return df.withColumn("score", F.lit(self.base_rate))
        predictions = PipelineModel.load(self.model_path).transform(df)
        return predictions.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )


def quality(predictions: DataFrame, label_column: str) -> dict[str, float | None]:
    """Return the class counts and, if both classes are present, the area under the ROC curve."""
    positives, negatives = _count_outcomes(predictions, label_column)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = (
        evaluator.evaluate(_get_labelled_rows(predictions, label_column))
        if positives and negatives
        else None
    )
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}


def _get_labelled_rows(df: DataFrame, label_column: str) -> DataFrame:
    return df.filter(f"{label_column} is not null").withColumn(
        "label", F.col(label_column).cast("double")
    )


def _count_outcomes(df: DataFrame, label_column: str) -> tuple[int, int]:
    return tuple(
        df.selectExpr(
            f"count_if({label_column})", f"count_if(not {label_column})"
        ).first()
    )
