"""Compute exact percentiles without collecting each group's values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_column: str,
    **percentiles: int,
) -> DataFrame:
    """Return each group's non-null count n and nearest-rank percentiles, at rank ceil(n * p / 100).

    Rows are first aggregated into a histogram, so the cumulative count only scans a group's distinct
    values. Prices in cents and transit times in days have low cardinality regardless of row count.
    """
    histogram = (
        df.dropna(subset=[value_column])
        .groupBy(*keys, value_column)
        .agg(count("*").alias("_rows"))
    )
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "_up_to": F.sum("_rows").over(window.orderBy(value_column)),
            count_column: F.sum("_rows").over(window),
        }
    )
    return cumulative.groupBy(*keys, count_column).agg(
        *(
            F.min(
                when(
                    col("_up_to") * 100 >= col(count_column) * percentile,
                    col(value_column),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
