"""SentencePiece encoding and decoding of a corpus. Neither requires a shuffle."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, size, transform

from funnelhouse.llm.arrays import split_by_weight
from funnelhouse.llm.corpus import select_id_and_text, broadcast_with_code
from funnelhouse.llm.files import read_bytes
from funnelhouse.llm.piece_model import PieceModel
from funnelhouse.llm.words import WordEncodingCache, iter_text_blocks

_IDS_PER_BLOCK = 1 << 20


def load_piece_model(spark: SparkSession, model_path: str) -> Broadcast:
    """Load and broadcast a `.model` file. The broadcast size scales with the vocabulary size."""
    return broadcast_with_code(spark, PieceModel(read_bytes(model_path)))


def encode_pieces(docs: DataFrame, model: Broadcast) -> DataFrame:
    """Encode each document, returning `doc_id`, `piece_ids`, `lossless` and `n_pieces`.

    `lossless` is false if the text does not round-trip: the model normalises it or lacks one of its
    characters, or it contains the space marker U+2581. Each input row yields one output row,
    including duplicates and null ids. Null or empty texts have no pieces. Other columns are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_model = model.value
        cache = WordEncodingCache(piece_model.encode_words)
        for block in iter_text_blocks(batches):
            ids = cache.encode(piece_model.words(block["text"]))
            is_lossless = pc.equal(
                piece_model.decode(ids), block["text"].cast(pa.binary())
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "piece_ids": ids, "lossless": is_lossless}
            )

    schema = "doc_id bigint, piece_ids array<int>, lossless boolean"
    return (
        select_id_and_text(docs)
        .mapInArrow(encode, schema)
        .withColumn("n_pieces", size("piece_ids"))
    )


def decode_pieces(encoded: DataFrame, model: Broadcast) -> DataFrame:
    """Decode rows of `doc_id` and `piece_ids` into `doc_id` and `text`.

    Null lists decode to empty text, and control ids are skipped. Null or out-of-range ids decode
    as the unknown piece. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_by_weight(
                pc.list_value_length(batch["ids"]).to_numpy(), _IDS_PER_BLOCK
            ):
                texts = model.value.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    raw_ids = coalesce(col("piece_ids").cast("array<bigint>"), array())
    ids = transform(raw_ids, lambda id_: coalesce(id_, lit(-1)))
    id_lists = encoded.select(col("doc_id").cast("bigint"), ids.alias("ids"))
    return select_id_and_text(id_lists.mapInArrow(decode, "doc_id bigint, text binary"))
