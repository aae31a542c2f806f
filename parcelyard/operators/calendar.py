"""Calendar helper for filling in dates with no activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list


def with_calendar(df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Add ``calendar``, an array of the distinct ``batch_date`` values in ``dates_df``, to every row.

    The array has one entry per day, so it stays small regardless of order volume.
    """
    calendar_df = (
        dates_df.select("batch_date").distinct().agg(collect_list("batch_date"))
    )
    return df.withColumn("calendar", calendar_df.scalar())
