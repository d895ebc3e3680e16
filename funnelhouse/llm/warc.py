"""Split a WARC file (ISO 28500) into records, tolerating corrupt sections."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

_GZIP_MARK = b"\x1f\x8b\x08"
_WARC_MARK = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES, _CHUNK_BYTES = 1 << 16, 1 << 13
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Extent(NamedTuple):
    """A byte range of a file: either a record, or unparseable bytes with `headers` set to None.

    For a record, `is_sound` is true unless its block fails the WARC-Block-Digest check.
    """

    offset: int
    length: int
    headers: dict[str, str] | None
    is_sound: bool


class _InvalidRecordError(Exception):
    pass


def read_extents(file: BinaryIO, is_compressed: bool) -> Iterator[Extent]:
    """Yield extents covering the whole file, with memory use independent of file and record size.

    A compressed file has one gzip member per record. After a corrupt section, reading resumes at
    the start of the next complete record. Header names are lowercased.
    """
    size = file.seek(0, io.SEEK_END)
    prev_end = offset = 0
    while offset < size:
        file.seek(offset)
        try:
            headers, is_valid = (
                _read_gzip_member if is_compressed else _read_uncompressed_record
            )(file)
        except (_InvalidRecordError, zlib.error):
            offset = _find_marker(
                file, _GZIP_MARK if is_compressed else _WARC_MARK, offset + 1
            )
            continue
        end = file.tell()
        if prev_end < offset:
            yield Extent(prev_end, offset - prev_end, None, False)
        yield Extent(offset, end - offset, headers, is_valid)
        prev_end = offset = end
    if prev_end < size:
        yield Extent(prev_end, size - prev_end, None, False)


def read_range(file: BinaryIO, offset: int, length: int) -> Iterator[bytes]:
    """Yield `length` bytes starting at `offset`, in chunks."""
    file.seek(offset)
    for bytes_read in range(0, length, _CHUNK_BYTES):
        yield file.read(min(_CHUNK_BYTES, length - bytes_read))


def _read_uncompressed_record(file: BinaryIO) -> tuple[dict[str, str], bool]:
    headers, is_valid, excess_bytes = _parse_record(
        iter(lambda: file.read(_CHUNK_BYTES), b"")
    )
    file.seek(-excess_bytes, io.SEEK_CUR)
    return headers, is_valid


def _read_gzip_member(file: BinaryIO) -> tuple[dict[str, str], bool]:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def decompress_chunks() -> Iterator[bytes]:
        while not decompressor.eof:
            if not (compressed := file.read(_CHUNK_BYTES)):
                raise _InvalidRecordError
            yield decompressor.decompress(compressed)

    chunks = decompress_chunks()
    headers, is_valid, excess_bytes = _parse_record(chunks)
    if excess_bytes or any(chunks):
        raise _InvalidRecordError
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return headers, is_valid


def _parse_record(chunks: Iterator[bytes]) -> tuple[dict[str, str], bool, int]:
    """Parse one record and return its headers, validity and the count of bytes read past its end."""
    header_bytes = b""
    while _BLANK_LINE not in header_bytes:
        if (
            len(header_bytes) > _MAX_HEADER_BYTES
            or (chunk := next(chunks, None)) is None
        ):
            raise _InvalidRecordError
        header_bytes += chunk
    header_bytes, _, first_chunk = header_bytes.partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace"))
    fields = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    headers = {name.lower(): value.strip() for name, _, value in fields}
    is_warc_header = header_bytes.startswith(_WARC_MARK) and all(
        colon for _, colon, _ in fields
    )
    if not (
        is_warc_header
        and re.fullmatch("[0-9]{1,19}", length := headers.get("content-length", ""))
    ):
        raise _InvalidRecordError

    algorithm, _, expected_digest = (
        headers.get("warc-block-digest", "").lower().partition(":")
    )
    hasher = hashlib.new(algorithm) if algorithm in _DIGEST_ALGORITHMS else None
    remaining, trailer = int(length), b""
    for chunk in chain([first_chunk], chunks):
        if hasher:
            hasher.update(chunk[:remaining])
        remaining, trailer = max(remaining - len(chunk), 0), trailer + chunk[remaining:]
        if len(trailer) >= len(_BLANK_LINE):
            break
    if not trailer.startswith(_BLANK_LINE):
        raise _InvalidRecordError
    is_valid = not hasher or _matches_digest(expected_digest, hasher.digest())
    return headers, is_valid, len(trailer) - len(_BLANK_LINE)


def _matches_digest(expected: str, digest: bytes) -> bool:
    """Check whether lowercase `expected` encodes the digest in base32 (the usual form) or hex."""
    base32 = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (base32.rstrip("="), digest.hex())


def _find_marker(file: BinaryIO, marker: bytes, offset: int) -> int:
    """Return the offset of the first `marker` at or after `offset`, or the end of file if absent."""
    while True:
        file.seek(offset)
        window = file.read(_CHUNK_BYTES + len(marker) - 1)
        if (index := window.find(marker)) >= 0 or len(window) < _CHUNK_BYTES:
            return offset + (index if index >= 0 else len(window))
        offset += _CHUNK_BYTES
