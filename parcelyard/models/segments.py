"""Cluster destination areas by shipping profile."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from parcelyard.functions.text import is_us_zip, zip3
from parcelyard.operators.cleaning import all_not_null
from parcelyard.operators.routing import with_zip_list_flags
from parcelyard.scratch import staged

FIGURES = ["mean_cost", "mean_oz", "mean_zone", "remote_share"]


def destination_profiles(labels: DataFrame, surcharge_zips: DataFrame) -> DataFrame:
    """Return the label count, mean cost, weight and zone, and remote share for each ``zip3``."""
    valid_labels = labels.where(
        all_not_null("cost", "weight_oz", "postal_zone") & is_us_zip("zip")
    )
    columns = map(col, ("cost", "weight_oz", "postal_zone", "remote"))
    means = [
        (F.sum(column.cast("decimal(14,2)")).cast("double") / count("*")).alias(name)
        for name, column in zip(FIGURES, columns)
    ]
    by_zip3 = with_zip_list_flags(valid_labels, surcharge_zips).groupBy(
        zip3("zip").alias("zip3")
    )
    return by_zip3.agg(count("*").alias("labels"), *means)


def segment(profiles: DataFrame, num_segments: int = 6, seed: int = 0) -> DataFrame:
    """Assign a ``segment`` using k-means on the standardised features, weighting all areas equally."""
    # There are at most 1,000 ZIP3 areas, so one partition is enough. Sorting makes the result deterministic.
    profiles = staged(profiles.repartition(1).sortWithinPartitions("zip3"))
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=FIGURES, outputCol="figures"),
        StandardScaler(inputCol="figures", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment"),
    ]
    model = Pipeline(stages=stages).fit(profiles)
    return model.transform(profiles).select(*profiles.columns, "segment")
