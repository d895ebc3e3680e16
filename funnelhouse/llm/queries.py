"""Per-document reports that run each operator on the full corpus in `source_dir`.

The directory contains the tables `documents` (doc_id, text, lang), `benchmark` (item_id, text) and
`labels` (doc_id, quality). Vocabularies are read from `tokenizer_dir`, by default $TOKENIZER_DIR.
"""

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from funnelhouse.llm.arrays import from_list_array
from funnelhouse.llm.corpus import read_table
from funnelhouse.llm.decontamination import detect_contamination
from funnelhouse.llm.licenses import scan_licenses
from funnelhouse.llm.line_chunks import remove_repeated_chunks
from funnelhouse.llm.mentions import BASE_KINDS
from funnelhouse.llm.perplexity import classify_quality
from funnelhouse.llm.personal_data import find_personal_data
from funnelhouse.llm.pieces import encode_pieces, load_piece_model
from funnelhouse.llm.repetition import compute_repetition_coverage
from funnelhouse.llm.token_files import read_token_files, write_token_files
from funnelhouse.llm.token_groups import cluster_similar_documents
from funnelhouse.sources.scratch import create_scratch_dir

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def trusted_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return (
        read_table(spark, source_dir, "labels").filter("quality = 1").select("doc_id")
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's declared licences, usage restrictions and supporting evidence."""
    licenses = scan_licenses(read_table(spark, source_dir, "documents"))
    formatted_columns = {
        name: array_join(name, ",") for name in ("licenses", "sentence_ids")
    }
    return licenses.withColumns(formatted_columns)


def document_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = load_piece_model(spark, vocabulary_path(PIECE_MODEL, tokenizer_dir))
    return encode_pieces(read_table(spark, source_dir, "documents"), model)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's word 13-gram benchmark overlap and a summary of the matched items."""
    documents, benchmark = (
        read_table(spark, source_dir, t) for t in ("documents", "benchmark")
    )
    return detect_contamination(documents, benchmark, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's personal data counts by kind and its spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return find_personal_data(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_file_contents(
    spark: SparkSession,
    source_dir: str,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and CRC-32."""
    output_dir = create_scratch_dir(spark)
    tokenizer_path = vocabulary_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, source_dir, "documents"), output_dir, tokenizer_path, end_id
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return read_token_files(spark, output_dir).mapInArrow(_summarize_token_ids, schema)


def _summarize_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = from_list_array(batch["token_ids"])
        checksums = [
            zlib.crc32(ids[start:end].astype("<u4")) for start, end in pairwise(offsets)
        ]
        columns = [
            batch["doc_id"],
            batch["start"],
            np.diff(offsets),
            np.array(checksums, np.int64),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text after removing line chunks that occur earlier in the corpus."""
    documents = read_table(spark, source_dir, "documents")
    deduplicated = remove_repeated_chunks(documents.select("doc_id", "text"))
    return deduplicated.select(
        "original.doc_id", *deduplicated.drop("original").columns
    )


def document_perplexities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it is kept."""
    documents = read_table(spark, source_dir, "documents")
    return classify_quality(documents, trusted_ids(spark, source_dir))


def repetition_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    return compute_repetition_coverage(read_table(spark, source_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 90% similarity of three-word shingles."""
    documents = read_table(spark, source_dir, "documents")
    return cluster_similar_documents(documents, shingle_words=3, min_percent=90)
