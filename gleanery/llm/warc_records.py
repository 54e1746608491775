"""Serialize and parse individual WARC 1.1 records and their Zstandard frames."""

import base64
import hashlib
import re
import struct
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

import zstandard

from gleanery.llm.archive_files import make_decompressor

# Magic numbers for compressed frames, skippable frames, and the skippable frame that holds a WARC dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

_READ_CHUNK_BYTES = 1 << 16
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_BLANK_LINE = b"\r\n\r\n"
# Headers required on every record, mapped to the patterns their values must match.
_MANDATORY_HEADER_PATTERNS = {
    "warc-record-id": r"<\S+>",
    "warc-type": r"[\w-]+",
    "warc-date": r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?",
    "content-length": r"\d{1,18}",
}
_TYPES_REQUIRING_TARGET_URI = (
    "request",
    "response",
    "resource",
    "revisit",
    "conversion",
    "continuation",
)


class InvalidArchive(ValueError):
    """Raised when a frame or record is malformed."""


class Frame(NamedTuple):
    """A Zstandard frame. ``content`` is an entire compressed frame, or the user data of a skippable frame."""

    magic: int
    content: bytes


def format_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed


def read_frame(stream: BinaryIO, max_bytes: int) -> Frame | None:
    """Read the next frame without decompressing it, using its block headers to find its end. Return None at EOF.

    The entire frame is always consumed, but the returned content is truncated shortly after it exceeds ``max_bytes``.
    """
    content = bytearray()

    def read_exact(size: int) -> bytes:
        data = stream.read(size)
        if len(data) < size:
            raise InvalidArchive("the file ends inside a frame")
        if len(content) <= max_bytes:
            content.extend(data)
        return data

    if not (magic_bytes := stream.read(4)):
        return None
    magic = int.from_bytes(magic_bytes, "little")
    if magic in SKIPPABLE_MAGICS:
        data_size = int.from_bytes(read_exact(4), "little")
        content.clear()
        for remaining in range(data_size, 0, -_READ_CHUNK_BYTES):
            read_exact(min(remaining, _READ_CHUNK_BYTES))
    elif magic == FRAME_MAGIC:
        content.extend(magic_bytes)
        descriptor, is_last_block = read_exact(1), False
        read_exact(zstandard.frame_header_size(magic_bytes + descriptor) - 5)
        while not is_last_block:
            block_header = int.from_bytes(read_exact(3), "little")
            is_last_block = block_header & 1
            is_rle_block = (block_header >> 1) & 3 == 1
            read_exact(1 if is_rle_block else block_header >> 3)
        has_checksum = descriptor[0] & 4
        read_exact(4 if has_checksum else 0)
    else:
        raise InvalidArchive("no Zstandard frame starts here")
    return Frame(magic, bytes(content))


def is_at_frame_boundary(stream: BinaryIO) -> bool:
    """Return whether the stream is at EOF or at the start of a frame."""
    position = stream.tell()
    magic_bytes = stream.read(4)
    stream.seek(position)
    return (
        magic_bytes in (b"", zstandard.FRAME_HEADER)
        or int.from_bytes(magic_bytes, "little") in SKIPPABLE_MAGICS
    )


def seek_frame(stream: BinaryIO, start: int) -> None:
    """Seek to the first compressed frame's magic number at or after ``start``, or to EOF if there is none."""
    while True:
        stream.seek(start)
        data = stream.read(_READ_CHUNK_BYTES)
        if (match_offset := data.find(zstandard.FRAME_HEADER)) >= 0:
            stream.seek(start + match_offset)
        if match_offset >= 0 or len(data) < _READ_CHUNK_BYTES:
            return
        start += _READ_CHUNK_BYTES - len(zstandard.FRAME_HEADER) + 1


def decode_frame(
    content: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress a frame. The library validates its declared size, checksum and dictionary id."""
    try:
        _check_size(max(len(content), zstandard.frame_content_size(content)), max_bytes)
        return decompressor.decompress(content, max_output_size=max_bytes)
    except zstandard.ZstdError as error:
        raise InvalidArchive(f"the frame cannot be decoded ({error})") from error


def load_dictionary(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    """Create a decompressor from the dictionary in a leading skippable frame, which may itself be compressed."""
    _check_size(len(content), max_bytes)
    if content.startswith(zstandard.FRAME_HEADER):
        content = decode_frame(content, zstandard.ZstdDecompressor(), max_bytes)
    try:
        return make_decompressor(content)
    except zstandard.ZstdError as error:
        raise InvalidArchive(f"the dictionary cannot be loaded ({error})") from error


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate exactly one record and return its headers, keyed by lowercase name, and its payload."""
    header_section, blank_line, remainder = record.partition(_BLANK_LINE)
    version, _, fields = header_section.partition(b"\r\n")
    if version not in _VERSIONS or not blank_line:
        raise InvalidArchive("the frame does not start with a WARC header")
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", fields.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        name = name.lower()
        if not colon or (name in headers and name in _MANDATORY_HEADER_PATTERNS):
            raise InvalidArchive(f"malformed or repeated header {line[:80]!r}")
        headers[name] = (
            f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
        )
    for name, pattern in _MANDATORY_HEADER_PATTERNS.items():
        if not re.fullmatch(pattern, headers.get(name, ""), re.ASCII):
            raise InvalidArchive(f"{name} is missing or malformed")
    if (
        headers["warc-type"] in _TYPES_REQUIRING_TARGET_URI
        and "warc-target-uri" not in headers
    ):
        raise InvalidArchive("warc-target-uri is missing")
    if headers["warc-type"] == "revisit" and "warc-profile" not in headers:
        raise InvalidArchive("warc-profile is missing")

    length = int(headers["content-length"])
    if remainder[length:] != _BLANK_LINE:
        raise InvalidArchive(
            f"content-length is {length}, but the frame has {len(remainder) - 4} bytes of content"
        )
    block = remainder[:length]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    # Revisit, truncated and segmented records do not contain the full payload, so its digest cannot be verified.
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _check_size(size: int, max_bytes: int) -> None:
    if size > max_bytes:
        raise InvalidArchive(f"the frame holds more than {max_bytes} bytes")


def _check_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise InvalidArchive(f"{name} does not match")
