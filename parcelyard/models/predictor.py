"""A linear model over categorical and numeric features, with a time-based train/test split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, Interaction, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat_ws, get, greatest, lit

from parcelyard.scratch import staged

HELD_OUT_DAYS = 7

_HASHED_FEATURES = 1 << 16
_EVERY_VALUE = 2**31 - 1


def first_held_out_day(df: DataFrame) -> date:
    """Return the start of the seven-day holdout period that ends on the latest ``batch_date``."""
    max_date = df.agg(F.max("batch_date")).first()[0] or date.max
    return max_date - timedelta(HELD_OUT_DAYS - 1)


def train_test_split_by_day(
    df: DataFrame, split_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set before ``split_date`` and a test set on or after it."""
    is_train = col("batch_date") < split_date
    return df.where(is_train), df.where(~is_train)


def feature_cross(*columns: Column | str) -> Column:
    """Combine several columns into one categorical feature."""
    return concat_ws("|", *columns)


@dataclass(frozen=True)
class Predictor:
    """A linear or logistic regression defined by its target and features.

    ``traits`` are categorical features, with no minimum frequency. If numeric ``measures`` are given, the
    model is a linear regression with one slope per category and measure. Otherwise it is a binary classifier
    that predicts a probability and uses feature hashing to bound the model size.
    """

    target: Column
    traits: Mapping[str, Column]
    measures: Sequence[Column] = ()
    weight: Column | None = None

    def train(self, df: DataFrame, model_dir: str) -> None:
        """Fit a model and save it to a new directory, so any later session can load it for scoring."""
        # Collapse rows with identical features into one weighted example to shrink the training set.
        features_df = self._described(df).withColumn(
            "label", self.target.cast("double")
        )
        weight = lit(1.0) if self.weight is None else self.weight
        grouped = features_df.groupBy(
            "_traits", *self._measure_names if self.measures else ["label"]
        )
        examples = grouped.agg(
            F.sum(weight).alias("weight"),
            (F.sum(weight * col("label")) / F.sum(weight)).alias("mean"),
        )
        examples = staged(examples.withColumn("label", col("mean")))
        model = Pipeline(stages=[] if examples.isEmpty() else self._stages()).fit(
            examples
        )
        model.save(f"{model_dir}/model")

    def score(self, df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
        """Add the saved model's prediction, never null or negative. A model trained on no rows predicts 0."""
        model = PipelineModel.load(f"{model_dir}/model")
        if not model.stages:
            prediction = lit(0.0)
        elif self.measures:
            prediction = greatest("prediction", lit(0.0))
        else:
            prediction = coalesce(get(vector_to_array(col("probability")), 1), lit(0.0))
        scored_df = model.transform(self._described(df))
        return scored_df.select(*df.columns, F.round(prediction, 6).alias(output_col))

    def backtest(
        self, df: DataFrame, split_date: date, model_dir: str, output_col: str
    ) -> DataFrame:
        """Train on the rows before ``split_date`` and score the rows on or after it."""
        train_df, test_df = train_test_split_by_day(df, split_date)
        self.train(train_df, model_dir)
        return self.score(test_df, model_dir, output_col)

    @property
    def _measure_names(self) -> list[str]:
        return [f"_measure{index}" for index in range(len(self.measures) + 1)]

    def _described(self, df: DataFrame) -> DataFrame:
        categorical_cols = [
            concat_ws("=", lit(name), value) for name, value in self.traits.items()
        ]
        numeric_cols = [
            coalesce(value.cast("double"), lit(0.0)) for value in self.measures
        ]
        return df.withColumns(
            {
                "_traits": array(lit("any"), *categorical_cols),
                **dict(zip(self._measure_names, [lit(1.0), *numeric_cols])),
            }
        )

    def _stages(self) -> list[Estimator]:
        if not self.measures:
            return [
                HashingTF(
                    inputCol="_traits",
                    outputCol="features",
                    numFeatures=_HASHED_FEATURES,
                ),
                LogisticRegression(
                    regParam=1e-4, standardization=False, maxIter=30, weightCol="weight"
                ),
            ]
        # Carrier and service have low cardinality, so Spark can use the single-pass normal equation solver.
        return [
            CountVectorizer(
                inputCol="_traits", outputCol="_flags", vocabSize=_EVERY_VALUE
            ),
            VectorAssembler(inputCols=self._measure_names, outputCol="_measures"),
            Interaction(inputCols=["_flags", "_measures"], outputCol="features"),
            LinearRegression(regParam=1e-3, weightCol="weight"),
        ]
