"""Five-stage pipeline that converts raw documents to SentencePiece token ids for training.

Each stage writes Parquet to the shared checkpoint directory and the next stage reads it back, so
losing an executor recomputes at most part of one stage. Every stage except the last preserves its
input columns, including extra ones. See the operators' docstrings for edge cases. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.llm.corpus import read_table
from funnelhouse.llm.decontamination import decontaminate
from funnelhouse.llm.line_chunks import dedup_lines
from funnelhouse.llm.perplexity import filter_by_perplexity
from funnelhouse.llm.pieces import encode_pieces, load_piece_model
from funnelhouse.llm.queries import PIECE_MODEL, trusted_ids, vocabulary_path
from funnelhouse.llm.token_groups import drop_near_duplicates
from funnelhouse.sources.scratch import create_scratch_dir, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or are perplexity outliers for their language."""
    return filter_by_perplexity(docs, trusted_ids(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks seen earlier in the corpus, then drop documents with no words left."""
    return dedup_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster, linked by 80% Jaccard similarity on 5-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark 13-grams cover at least 5% of the words."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and record whether they decode to the original."""
    return encode_pieces(docs, load_piece_model(spark, vocabulary_path(PIECE_MODEL)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, which must also hold `labels` and `benchmark`."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = create_scratch_dir(spark)
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs
