"""Test fixity audits on synthetic, deliberately corrupted WARC files."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from funnelhouse.llm.fixity import ROOT_LEVEL, audit_merkle_trees, build_merkle_trees
from funnelhouse.llm.warc import read_extents
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, collect_tuples

ARCHIVES_SCHEMA = "replica string, file string, path string, level string"


def record(number, block=None):
    block = f"page {number} ".encode() * 20 if block is None else block
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{number}>\r\n"
        f"WARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def member(*arguments):
    return gzip.compress(record(*arguments), mtime=0)


def offset_of(records, number):
    return sum(map(len, records[:number]))


@pytest.fixture
def trees(spark, tmp_path):
    """Return a Merkle tree builder taking {file: {replica: records}} and extra `ARCHIVES_SCHEMA` rows."""

    def build_trees(files, *extra_rows):
        rows = []
        for name, replicas in files.items():
            for replica, records in replicas.items():
                (path := tmp_path / f"{replica}-{name}").write_bytes(b"".join(records))
                rows.append((replica, name, str(path), "clashing"))
        archives_df = make_dataframe(
            spark, ARCHIVES_SCHEMA, [*rows, *rows[:1], *extra_rows]
        )
        return build_merkle_trees(archives_df, str(tmp_path / "trees"), range_bytes=500)

    return build_trees


def collect_audit_findings(trees_df):
    columns = ("file", "replica", "finding", "offset", "record_id", "good_offset")
    return collect_tuples(audit_merkle_trees(trees_df).select(*columns))


@pytest.mark.parametrize("encode", [record, member])
def test_bit_flip_does_not_affect_other_records(encode):
    records = [
        encode(0),
        encode(1, b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08"),
        encode(2, b""),
        encode(3),
    ]
    for pos in range(offset_of(records, 1), offset_of(records, 2)):
        corrupted = bytearray(b"".join(records))
        corrupted[pos] ^= 1 << pos % 8
        extents = list(read_extents(io.BytesIO(corrupted), encode is member))
        assert sum(extent.length for extent in extents) == len(corrupted)
        valid_offsets = {extent.offset for extent in extents if extent.is_sound}
        assert valid_offsets >= {offset_of(records, number) for number in (0, 2, 3)}


def test_reports_offset_and_replica_for_each_corruption_type(trees):
    gzipped = [member(n) for n in range(900)]
    plain = [record(n) for n in range(5)]
    bit_flipped = list(gzipped)
    altered = list(plain)
    corrupted = list(plain)
    disputed = list(plain)
    bit_flipped[700] = (
        gzipped[700][:40] + bytes([gzipped[700][40] ^ 1]) + gzipped[700][41:]
    )
    altered[1], disputed[3] = (record(n, f"PAGE {n} ".encode() * 20) for n in (1, 3))
    corrupted[2] = plain[2].replace(b"page", b"pagf", 1)
    files = {
        "big.warc.gz": {
            "a": gzipped,
            "b": bit_flipped,
            "c": [*gzipped[:898], gzipped[899]],
        },
        "plain.warc": {"a": altered, "b": corrupted, "c": [*plain[:4], plain[4][:50]]},
        "pair.warc": {"a": plain, "b": disputed},
    }
    last_offset = offset_of(gzipped, 899)
    assert_same_rows(
        collect_audit_findings(trees(files)),
        [
            ("big.warc.gz", "b", "unreadable", offset_of(gzipped, 700), None, None),
            ("big.warc.gz", "b", "missing", None, "<urn:700>", offset_of(gzipped, 700)),
            ("big.warc.gz", "c", "missing", None, "<urn:898>", offset_of(gzipped, 898)),
            (
                "big.warc.gz",
                "c",
                "moved",
                offset_of(gzipped, 898),
                "<urn:899>",
                last_offset,
            ),
            (
                "plain.warc",
                "a",
                "altered",
                offset_of(plain, 1),
                "<urn:1>",
                offset_of(plain, 1),
            ),
            (
                "plain.warc",
                "b",
                "corrupt",
                offset_of(plain, 2),
                "<urn:2>",
                offset_of(plain, 2),
            ),
            ("plain.warc", "c", "unreadable", offset_of(plain, 4), None, None),
            ("plain.warc", "c", "missing", None, "<urn:4>", offset_of(plain, 4)),
            ("pair.warc", "a", "disputed", offset_of(plain, 3), "<urn:3>", None),
            ("pair.warc", "b", "disputed", offset_of(plain, 3), "<urn:3>", None),
            ("pair.warc", "c", "missing_file", None, None, None),
        ],
    )


def test_intact_edge_case_files_have_equal_roots_and_skip_traversal(trees, tmp_path):
    records = [
        member(1),
        member(1),
        member(2, b""),
        member(3, random.Random(1).randbytes(3_000_000)),
    ]
    files = {
        "odd.warc.gz": {"a": records, "b": records},
        "empty.warc": {"a": [], "b": []},
    }
    trees_df = trees(
        files, (None, "x", "y", None), ("a", "gone", f"{tmp_path}/gone", None)
    )
    roots_df = trees_df.filter(f"level = {ROOT_LEVEL}")
    assert (roots_df.count(), roots_df.select("digest").distinct().count()) == (4, 2)
    assert (
        collect_audit_findings(trees_df)
        == collect_audit_findings(trees_df.filter("level > 0 OR replica = 'a'"))
        == []
    )


def test_single_replica_is_verified_against_its_own_digests(trees):
    corrupted = [record(0), record(1).replace(b"page", b"pagf", 1)]
    findings = collect_audit_findings(trees({"only.warc": {"a": corrupted}}))
    assert findings == [
        ("only.warc", "a", "corrupt", len(corrupted[0]), "<urn:1>", None)
    ]


def test_empty_input_returns_no_findings(trees):
    assert collect_audit_findings(trees({})) == []
