"""Aggregate measures shared across reports."""

from pyspark.sql import Column
from pyspark.sql.functions import count, count_if


def outcome_counts(count_alias: str = "prospects") -> tuple[Column, Column]:
    """Return aggregates for the prospect count, named `count_alias`, and the `installed` count."""
    return count("*").alias(count_alias), count_if("is_installed").alias("installed")
