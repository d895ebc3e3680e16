"""Shared helpers for reading a corpus and working with document DataFrames."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length

from funnelhouse.operators.joins import broadcast_if_small
from funnelhouse.session import session_settings
from funnelhouse.sources.readers import source_path
from funnelhouse.sources.scratch import materialize

# Clean up shuffle files when a job ends, and send text to Python in small Arrow batches.
LOW_FOOTPRINT_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read `<source_dir>/<name>.parquet` without enforcing a schema."""
    return spark.read.parquet(source_path(source_dir, name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`. Null text becomes empty, and invalid UTF-8 becomes U+FFFD."""
    text = coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def materialize_and_free_shuffles(
    df: DataFrame, location: str | None = None
) -> DataFrame:
    """Materialize the DataFrame and immediately clean up its shuffle files."""
    with session_settings(df.sparkSession, LOW_FOOTPRINT_SPARK_CONF):
        return materialize(df, location)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` appears in `excluded_docs`, using a null-safe anti join."""
    ids = materialize_and_free_shuffles(excluded_docs.select("doc_id").distinct())
    return docs.join(
        broadcast_if_small(ids), docs["doc_id"].eqNullSafe(ids["doc_id"]), "anti"
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include its class definitions."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
