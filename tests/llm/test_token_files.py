"""Tests for token files: tokenizer parity, ordering, partial reads and corruption detection."""

import io
import random
import struct
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from funnelhouse.llm.queries import BYTE_TOKENIZER, token_file_contents
from funnelhouse.llm.token_files import read_token_files, write_token_files
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    documents,
    generate_text,
    tokenizer_file,
    with_edge_case_rows,
)

EOS_TOKEN_ID = 2
FRAGMENTS = [*"  \n\t  　\u0085a1é.«漢😀", "'s", "'ll", " the", "<|endoftext|>"]


def write(spark, token_dir, rows, **options):
    docs_df = documents(spark, rows)
    write_token_files(
        docs_df, str(token_dir), tokenizer_file(BYTE_TOKENIZER), EOS_TOKEN_ID, **options
    )


def read(spark, token_dir, *doc_ids):
    doc_ids_df = (
        make_dataframe(spark, "doc_id bigint", [(i,) for i in doc_ids])
        if doc_ids
        else None
    )
    return sorted(
        collect_tuples(read_token_files(spark, str(token_dir), doc_ids_df)),
        key=lambda row: row[1],
    )


def expected_rows(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    ):
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        yield doc_id, offset, ids
        offset += len(ids)


def test_round_trip_matches_reference_tokenizer(spark, tmp_path):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)]
    rows = with_edge_case_rows([*texts[1:], generate_text(1, 600_000), texts[0]])
    token_dir = tmp_path / "with space"
    write(spark, token_dir, rows, file_bytes=8_000)
    expected = list(expected_rows(rows))
    assert read(spark, token_dir) == expected
    assert read(spark, token_dir, 7, 8, 8, 1200, -5) == [
        r for r in expected if r[0] in (7, 8, 1200)
    ]

    files = sorted(token_dir.glob("*.zst"))
    stream = io.BytesIO(b"".join(file.read_bytes() for file in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .readall()
    )
    assert len(files) > 5
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        id_ for *_, ids in expected for id_ in ids
    ]


def test_corruption_fails_only_reads_of_affected_frames(spark, tmp_path):
    rows = [(0, "first"), (1, "second")]
    write(spark, tmp_path, rows)
    [file] = tmp_path.glob("*.zst")
    # Deliberately corrupt the first document, and add an orphaned file to simulate a lost task.
    content = bytearray(file.read_bytes())
    content[10] ^= 1
    file.write_bytes(content)
    (tmp_path / "000000-0000-abandoned.zst").write_bytes(content[:20])

    assert read(spark, tmp_path, 1) == list(expected_rows(rows))[1:]
    with pytest.raises(PythonException, match="frame 0 of .* is damaged"):
        read(spark, tmp_path, 0)
    file.write_bytes(content[:-1])
    with pytest.raises(PythonException, match="the seek table of .* is damaged"):
        read(spark, tmp_path, 1)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write(spark, tmp_path, [])
    assert read(spark, tmp_path) == []


def test_rejects_tokenizer_that_normalizes_text(spark, tmp_path):
    lowercasing_tokenizer = tokenizer_file("word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        write_token_files(
            documents(spark, ["a"]), str(tmp_path), lowercasing_tokenizer, EOS_TOKEN_ID
        )


def test_token_file_contents_reports_offsets_lengths_and_checksums(
    spark, small_dir, sample_rows
):
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, offset, ids in expected_rows(sample_rows)
    ]
    assert_same_rows(collect_tuples(token_file_contents(spark, small_dir)), expected)
