"""Store token ids in seekable Zstandard files with random access to individual documents.

Files follow the Zstandard seekable format, so `zstd -d` decompresses each to a flat array of
little-endian token ids. The file layout is:

1. one independent frame per document;
2. a skippable frame with the token id width and the document ids;
3. the seek table: each frame's compressed size, decompressed size and checksum (low half of XXH64).

Each task attempt writes uniquely named files. Readers only open files listed in the manifest, a
Parquet table committed by Spark, so orphan files from a lost executor are never read.
"""

import json
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lit,
    posexplode,
    spark_partition_id,
    zeroifnull,
)
from tokenizers import Tokenizer

from funnelhouse.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    split_by_weight,
    to_list_array,
)
from funnelhouse.llm.corpus import (
    LOW_FOOTPRINT_SPARK_CONF,
    select_id_and_text,
    broadcast_with_code,
)
from funnelhouse.llm.files import create_file, open_file, read_bytes
from funnelhouse.llm.words import (
    WordEncodingCache,
    byte_classes,
    split_at_boundaries,
    iter_text_blocks,
    to_strings,
    utf8_bytes,
)
from funnelhouse.operators.joins import broadcast_if_small
from funnelhouse.session import session_settings
from funnelhouse.sources.filesystem import qualify_path

# Constants of the Zstandard seekable format.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_FRAME_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
_MANIFEST_SCHEMA = (
    "part int, sequence int, file string, n_tokens bigint, doc_ids array<bigint>"
)
_BATCH_BYTES = 4 << 20
_WORDS_PER_STRING = 200

_VISIBLE_ASCII = byte_classes(rb"[!-~]").astype(bool)
# ASCII letters and digits, plus UTF-8 lead bytes that never start a whitespace character.
_WORD_START = byte_classes(rb"[0-9A-Za-z\xC3-\xE0\xE4-\xF4]").astype(bool)


class CorruptTokenFileError(ValueError):
    """Raised when a token file's contents do not match its seek table or the manifest."""


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int,
    file_bytes: int = 256 << 20,
) -> None:
    """Tokenize each text, append `eos_token_id`, and write the results in ascending `doc_id` order.

    The tokenizer must be a byte-level BPE in the `tokenizers` JSON format. `output_dir` must be new
    and accessible to all executors. The writer rolls over to a new file after the document that
    brings the current one to at least `file_bytes`.

    Every row is written: null ids sort first, and duplicate ids are ordered by text. Null or empty
    text is encoded as the EOS token alone. Empty input produces an empty manifest. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    output_dir = qualify_path(spark, output_dir)
    encoder = broadcast_with_code(
        spark, _ByteLevelEncoder(read_bytes(tokenizer_path), eos_token_id)
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = encoder.value.documents(iter_text_blocks(batches))
        for sequence, first_doc in enumerate(documents):
            name = f"{first_doc[0]:06d}-{sequence:04d}-{uuid.uuid4().hex}.zst"
            with create_file(f"{output_dir}/{name}") as file:
                doc_ids, n_tokens = _write_frames(
                    file, chain([first_doc], documents), file_bytes
                )
            entry = [first_doc[0], sequence, name, n_tokens, doc_ids]
            types = [
                pa.int32(),
                pa.int32(),
                pa.string(),
                pa.int64(),
                pa.list_(pa.int64()),
            ]
            names = ["part", "sequence", "file", "n_tokens", "doc_ids"]
            yield pa.record_batch(
                [pa.array([value], dtype) for value, dtype in zip(entry, types)], names
            )

    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    manifest_df = sorted_df.withColumn("part", spark_partition_id()).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    with session_settings(spark, LOW_FOOTPRINT_SPARK_CONF):
        manifest_df.write.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `token_ids` and `start` (its global token offset).

    If `doc_ids_df` is given, only the files and frames matching its `doc_id` column are read and
    decompressed; ids that were never written produce no rows.
    Raises `CorruptTokenFileError` in any task that reads a corrupt frame or seek table.
    """
    input_dir = qualify_path(spark, input_dir)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    files_df = _with_start_offset(manifest_df).select("file", "start", "n_tokens")
    if doc_ids_df is None:
        files_df = files_df.withColumn("frames", lit(None).cast("array<int>"))
    else:
        frames_df = manifest_df.select(
            "file", posexplode("doc_ids").alias("frame", "doc_id")
        )
        distinct_ids_df = doc_ids_df.select("doc_id").distinct()
        matched_frames_df = frames_df.join(
            broadcast_if_small(distinct_ids_df), "doc_id", "semi"
        )
        frames_by_file_df = matched_frames_df.groupBy("file").agg(
            collect_list("frame").alias("frames")
        )
        files_df = files_df.join(frames_by_file_df, "file")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{input_dir}/{entry['file']}") as file:
                reader = _TokenFileReader(file, entry["file"], entry["n_tokens"])
                yield from reader.documents(entry["frames"], entry["start"])

    # Set the partition count explicitly: a manifest row's size does not reflect its read cost.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id bigint, start bigint, token_ids array<int>"
    return files_df.repartition(n_partitions).mapInArrow(read_partition, schema)


def _with_start_offset(manifest_df: DataFrame) -> DataFrame:
    """Add each file's starting token offset. The global window sees only one row per write task."""
    preceding_rows = (Window.unboundedPreceding, -1)
    partition_totals_df = manifest_df.groupBy("part").agg(
        F.sum("n_tokens").alias("total")
    )
    partition_offset = F.sum("total").over(
        Window.orderBy("part").rowsBetween(*preceding_rows)
    )
    partition_window = (
        Window.partitionBy("part").orderBy("sequence").rowsBetween(*preceding_rows)
    )
    return manifest_df.join(
        partition_totals_df.select("part", partition_offset.alias("base")), "part"
    ).withColumn(
        "start",
        zeroifnull("base") + zeroifnull(F.sum("n_tokens").over(partition_window)),
    )


class _ByteLevelEncoder:
    """Encodes text with the `tokenizers` library, caching the result for each distinct word."""

    def __init__(self, tokenizer_json: bytes, eos_token_id: int):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or " " in token["content"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE that leaves the text as it is"
            )
        token_lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        token_lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self._token_bytes = np.array(
            [
                token_lengths.get(token_id, 0)
                for token_id in range(max(token_lengths) + 1)
            ]
        )
        self._id_type = "<u2" if max(eos_token_id, *token_lengths) < 1 << 16 else "<u4"
        self._definition = tokenizer_json
        self._end_id = eos_token_id
        self._tokenizer = self._memo = None

    def documents(
        self, blocks: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each row's `part`, `doc_id` and token ids, with the EOS token appended."""
        if self._memo is None:
            self._tokenizer = Tokenizer.from_buffer(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._memo = WordEncodingCache(self._encode_words)
        for block in blocks:
            token_ids, offsets = from_list_array(
                self._memo.encode(split_at_boundaries(block["text"], _find_safe_splits))
            )
            ids_with_eos = np.insert(token_ids, offsets[1:], self._end_id).astype(
                self._id_type
            )
            documents = np.split(
                ids_with_eos, (offsets + np.arange(len(offsets)))[1:-1]
            )
            yield from zip(
                block["part"].to_pylist(), block["doc_id"].to_pylist(), documents
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in bulk, joining them only where the tokenizer is guaranteed to split."""
        data, offsets = utf8_bytes(words)
        can_join = np.concatenate([[False], _find_safe_splits(data), [False]])[offsets]
        can_join[::_WORDS_PER_STRING] = False
        encoded = []
        for text in to_strings(data, offsets[~can_join]).to_pylist():
            encoded += self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
        token_ids = np.array(encoded, np.int32)
        return to_list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Mark the spaces before which the tokenizer always splits, regardless of wider context."""
    is_safe = _VISIBLE_ASCII.take(data[:-1])
    is_safe[:-1] |= _WORD_START.take(data[2:])
    return is_safe & (data[1:] == ord(" "))


def _checksum(payload: bytes | np.ndarray) -> int:
    return xxhash.xxh64_intdigest(payload) & 0xFFFFFFFF


def _write_frames(
    file: pa.NativeFile,
    documents: Iterable[tuple[int, int, np.ndarray]],
    file_bytes: int,
) -> tuple[list[int | None], int]:
    """Write documents until the file reaches `file_bytes`; return their ids and token count."""
    compressor = zstandard.ZstdCompressor(level=1)
    seek_table, doc_ids, n_tokens = bytearray(), [], 0
    for _, doc_id, token_ids in documents:
        frame_size = file.write(compressor.compress(token_ids.tobytes()))
        seek_table += struct.pack(
            _ENTRY, frame_size, token_ids.nbytes, _checksum(token_ids)
        )
        doc_ids.append(doc_id)
        n_tokens += len(token_ids)
        if file.tell() >= file_bytes:
            break
    index_entries = np.array(
        [(doc_id or 0, doc_id is None) for doc_id in doc_ids], _DOCUMENT_DTYPE
    )
    index = zstandard.ZstdCompressor(write_checksum=True).compress(
        bytes([token_ids.itemsize]) + index_entries.tobytes()
    )
    frame_size = file.write(
        struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(index)) + index
    )
    seek_table += struct.pack(_ENTRY, frame_size, 0, _checksum(b""))
    seek_table += struct.pack(
        _FOOTER, len(doc_ids) + 1, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
    )
    file.write(
        struct.pack(_FRAME_HEADER, _SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
    )
    return doc_ids, n_tokens


class _TokenFileReader:
    """Reads an open token file, loading its seek table and document index on initialization."""

    def __init__(self, file: pa.NativeFile, name: str, n_tokens: int):
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - struct.calcsize(_FOOTER)
        self._require(footer_offset >= 0, "the seek table")
        footer = file.read_at(struct.calcsize(_FOOTER), footer_offset)
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        table_offset = footer_offset - n_frames * struct.calcsize(_ENTRY)
        is_valid_footer = (flags, magic) == (_CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._require(
            is_valid_footer and 0 <= table_offset < footer_offset, "the seek table"
        )
        seek_table = np.frombuffer(
            file.read_at(footer_offset - table_offset, table_offset), "<u4"
        ).reshape(-1, 3)
        self._offsets, self._sizes, self._checksums = (
            lengths_to_offsets(seek_table[:, 0]),
            *seek_table[:-1, 1:].T,
        )
        header_size = struct.calcsize(_FRAME_HEADER)
        self._require(self._offsets[-1] + header_size == table_offset, "the seek table")

        index = self._decompress(
            self._stored(n_frames - 1, n_frames)[header_size:], "the index"
        )
        self._id_type = np.dtype(f"<u{index[0]}")
        self._documents = np.frombuffer(index, _DOCUMENT_DTYPE, offset=1)
        self._starts = lengths_to_offsets(self._sizes // self._id_type.itemsize)
        self._require(self._starts[-1] == n_tokens, "the seek table")

    def documents(
        self, frames: list[int] | None, start: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the documents in `frames` (all if None); `start` is this file's token offset."""
        frames = np.arange(len(self._sizes)) if frames is None else np.sort(frames)
        for batch_slice in split_by_weight(self._sizes[frames], _BATCH_BYTES):
            batch_frames = frames[batch_slice]
            token_ids = np.frombuffer(
                b"".join(self._plain(batch_frames)), self._id_type
            ).astype(np.int32)
            index_entries = self._documents[batch_frames]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        index_entries["doc_id"].copy(),
                        mask=index_entries["is_null"].copy(),
                    ),
                    "start": start + self._starts[batch_frames],
                    "token_ids": to_list_array(
                        token_ids,
                        lengths_to_offsets(np.diff(self._starts)[batch_frames]),
                    ),
                }
            )

    def _plain(self, frames: np.ndarray) -> Iterator[bytes]:
        """Decompress frames and verify checksums, coalescing adjacent frames into one read."""
        for run in np.split(frames, np.flatnonzero(np.diff(frames) > 1) + 1):
            compressed = self._stored(run[0], run[-1] + 1)
            offsets = (
                self._offsets[run[0] : run[-1] + 2] - self._offsets[run[0]]
            ).tolist()
            for frame, start, end in zip(run.tolist(), offsets, offsets[1:]):
                decompressed = self._decompress(compressed[start:end], f"frame {frame}")
                self._require(
                    _checksum(decompressed) == self._checksums[frame], f"frame {frame}"
                )
                yield decompressed

    def _stored(self, start_frame: int, end_frame: int) -> bytes:
        return self._file.read_at(
            self._offsets[end_frame] - self._offsets[start_frame],
            self._offsets[start_frame],
        )

    def _decompress(self, frame: bytes, section: str) -> bytes:
        try:
            return self._decompressor.decompressobj().decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"{section} of {self._name} is damaged"
            ) from error

    def _require(self, condition: bool, section: str) -> None:
        if not condition:
            raise CorruptTokenFileError(f"{section} of {self._name} is damaged")
