"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION = b"WARC/1.1"
LINE_END = b"\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or incomplete."""


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def hex_digest(digest: str) -> str:
    return base64.b32decode(digest.removeprefix("sha1:")).hex()


def record_id(name: str) -> str:
    """Return a deterministic record id (UUIDv5) derived from ``name``."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, recomputing the block digest and length. Fields set to ``None`` are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return LINE_END.join([VERSION, *header, b"", block, b"", b""])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and block of each record, after validating the block's length and digest."""
    while version := stream.readline():
        if version.rstrip() != VERSION:
            raise ArchiveError(f"Expected a record, found {version[:40]!r}.")
        fields = {}
        while line := stream.readline().rstrip(LINE_END):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(4) != 2 * LINE_END or labelled_digest(block) != fields.get(
            "WARC-Block-Digest"
        ):
            raise ArchiveError(
                f"Record {fields.get('WARC-Record-ID')} does not match its length or digest."
            )
        yield fields, block
