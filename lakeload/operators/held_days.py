"""Days of a batch that would wipe out somebody's rows if they were replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_days(batch: DataFrame, loaded: DataFrame, day: str = "day", party: str = "buyerid") -> DataFrame:
    """One row per day of the batch: ``day``, ``batch_rows``, ``loaded_rows``,
    ``missing_buyers`` and ``held``.

    A party is missing when the loaded table has rows of it for that day and the batch
    has none; such a day arrived in part and is held. Rows without a party hold no day.
    Both sides are counted by day and party before they meet, and only the batch's days
    are read from the loaded table.
    """
    days = batch.select(day).distinct()
    counted = batch.select(day, party, F.lit(1).alias("batch"), F.lit(0).alias("loaded")).unionByName(
        loaded.join(days, day, "left_semi").select(day, party, F.lit(0).alias("batch"), F.lit(1).alias("loaded"))
    )
    parties = counted.groupBy(day, party).agg(F.sum("batch").alias("batch"), F.sum("loaded").alias("loaded"))
    missing = F.col(party).isNotNull() & (F.col("batch") == 0)
    checked = parties.groupBy(day).agg(
        F.sum("batch").alias("batch_rows"), F.sum("loaded").alias("loaded_rows"), F.count_if(missing).alias("missing_buyers")
    )
    return checked.withColumn("held", F.col("missing_buyers") > 0)
