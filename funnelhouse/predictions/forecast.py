"""A forecast of daily contact volumes, for staffing the call centre."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    dayofweek,
    explode,
    floor,
    lit,
    pmod,
    when,
)

from funnelhouse.functions.times import truncate_to_day
from funnelhouse.models.call_center import CallCenter
from funnelhouse.models.contacts import SOURCE_TABLES

_LEVEL_DAYS = 28

# 52 weeks, so that a day is compared with the same weekday of the year before.
_YEAR_DAYS = 364
_MAX_HORIZON_DAYS = _YEAR_DAYS - _LEVEL_DAYS

# Pseudocounts added to the numerator and denominator to shrink a ratio towards 1 at low volumes.
_WEEKDAY_PRIOR = 7
_SEASON_PRIOR = 200


def contact_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2024, 10, 1),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual contacts per lead source for `days` starting at `first_day`.

    The forecast uses the full history before `first_day`, and nothing later. It multiplies the
    source's daily mean over the last four weeks by a day-of-week factor from its full history and
    a seasonal factor from the same weeks of all prior years.
    """
    if not 0 < days <= _MAX_HORIZON_DAYS:
        raise ValueError(f"days must lie between 1 and {_MAX_HORIZON_DAYS}")
    contacts = CallCenter(spark, source_dir).contacts()
    contact_days = contacts.select(
        "source_table", truncate_to_day("dh_campaign_entry").alias("day"), lit(1)
    )
    horizon = spark.range(days, numPartitions=1).select(
        explode(lit(list(SOURCE_TABLES))).alias("source_table"),
        date_add(lit(first_day), col("id").cast("int")).alias("day"),
        lit(0).alias("contacts"),
    )

    day_offset = datediff("day", lit(first_day))
    level = _sum_past_contacts(day_offset, day_offset >= -_LEVEL_DAYS) / _LEVEL_DAYS
    weekday_total = _sum_past_contacts(day_offset, lit(True), dayofweek("day"))
    overall_total = _sum_past_contacts(day_offset, lit(True))
    weekday_factor = (7 * weekday_total + _WEEKDAY_PRIOR) / (
        overall_total + _WEEKDAY_PRIOR
    )

    # Each seasonal year starts four weeks before the anniversary of `first_day`.
    year_offset = floor((day_offset + _LEVEL_DAYS) / _YEAR_DAYS)
    season_day = pmod(day_offset + _LEVEL_DAYS, lit(_YEAR_DAYS))
    # Skip years with no data in the first week, so a source's launch isn't mistaken for seasonality.
    was_active = (
        F.min(season_day).over(Window.partitionBy("source_table", year_offset)) < 7
    )
    past_level_total = _sum_past_contacts(day_offset, col("season_day") < _LEVEL_DAYS)
    past_horizon_total = _sum_past_contacts(
        day_offset, (col("season_day") - _LEVEL_DAYS).between(0, days - 1)
    )
    seasonal_factor = (past_horizon_total * _LEVEL_DAYS / days + _SEASON_PRIOR) / (
        past_level_total + _SEASON_PRIOR
    )
    return (
        horizon.union(contact_days.filter(day_offset < days))
        .groupBy("source_table", "day")
        .agg(F.sum("contacts").alias("actual"))
        .withColumn("season_day", when((year_offset < 0) & was_active, season_day))
        .withColumn("forecast", level * weekday_factor * seasonal_factor)
        .filter(day_offset >= 0)
        .drop("season_day")
    )


def _sum_past_contacts(
    day_offset: Column, condition: Column, *partition_cols: Column
) -> Column:
    """Sum contacts on past days matching `condition`, per source and `partition_cols`."""
    contacts = when((day_offset < 0) & condition, col("actual")).otherwise(0)
    return F.sum(contacts).over(Window.partitionBy("source_table", *partition_cols))
