"""Write web pages to sharded WARC archives and read them back.

Records are sorted by page id and range-partitioned into shards of equal size. A task streams a shard
into gzip files, one member per record, and rolls over to a new file at a given compressed size. Ids,
dates, shard bounds and file names are derived from the rows and the arguments, so the output is
byte-for-byte deterministic regardless of input partitioning.

Each file is written under a temporary name and renamed once complete; a retried task overwrites it
with identical content. The manifest is committed last, in the same way, and is the source of truth for readers.
Executors access the folder through ``pyarrow.fs``: a shared mount, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    isnull,
    lit,
    lpad,
    octet_length,
    sha1,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import warc_format
from tillhouse.llm.arrays import batch_by_size, iter_rows
from tillhouse.llm.documents import utf8_bytes
from tillhouse.llm.execution import (
    prepare_session,
    checkpoint_to_scratch,
    get_shuffle_partitions,
)
from tillhouse.llm.warc_format import ArchiveError
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import bucket_index, with_running_aggregates
from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import scratch_scope

MANIFEST = "manifest"
PLACEHOLDER_URL = "about:blank"
# Extension fields, which let a reader restore the table's columns from any single record.
PAGE_ID = "X-Page-Id"
PAYLOAD_LENGTH = "X-Payload-Length"
REFERS_TO_PAGE = "X-Refers-To-Page-Id"
HEADER_BYTES, SMALLEST_SHARD_BYTES = 400, 1 << 20

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive write options. ``shards`` defaults to the session's shuffle partitions. A naive ``captured_at`` is UTC."""

    captured_at: datetime = datetime(1970, 1, 1)
    shards: int | None = None
    file_bytes: int = 1 << 30
    revisit_bytes: int = 1000
    compression_level: int = 4

    @property
    def date(self) -> str:
        timestamp = (
            self.captured_at.astimezone(UTC)
            if self.captured_at.tzinfo
            else self.captured_at
        )
        return f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"


def write_archives(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id is the response record and
    the others are revisit records. No file exceeds ``file_bytes``, unless it holds a single oversized record.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and spaces and control characters in urls
    are percent-encoded. Null ids sort first, and a hash breaks ties between pages with the same id. Duplicate rows
    each get a record. Empty input produces an empty manifest. A folder can be published only once.
    """
    spark = pages.sparkSession
    prepare_session(spark)
    target = Folder(spark, folder)
    temp_manifest = f"{MANIFEST}-{uuid4().hex}.open"
    if target.exists(MANIFEST):
        raise FileExistsError(f"{folder} already holds published archives.")

    records = _with_digest_and_key(pages)
    with scratch_scope():
        metadata = checkpoint_to_scratch(
            records.withColumn("size", octet_length("payload")).drop("payload")
        )
        bounds = _shard_bounds(metadata, layout.shards or get_shuffle_partitions(spark))
        # Each revisit marker row sorts just before its page, so the payloads are shuffled only once.
        sorted_records = (
            records.unionByName(
                _find_revisits(metadata, layout.revisit_bytes), allowMissingColumns=True
            )
            .select(
                bucket_index(col("key"), bounds).alias("shard"),
                "key",
                "original",
                "page_id",
                "url",
                "payload",
            )
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions("key", isnull("original"))
        )
        manifest = sorted_records.mapInArrow(
            partial(_write_shard_files, target.uri, layout),
            from_arrow_schema(MANIFEST_SCHEMA),
        )
        manifest.write.json(f"{folder}/{temp_manifest}")
    target.publish(temp_manifest, MANIFEST)
    return read_manifest(spark, folder)


def _with_digest_and_key(pages: DataFrame) -> DataFrame:
    """Add the payload ``digest`` and a string ``key`` that sorts by page id and then by content hash."""
    page_id = col("page_id").cast("long")
    payload = utf8_bytes("html")
    records = pages.select(
        page_id,
        utf8_bytes("url").alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    sort_prefix = coalesce(lpad(F.hex(page_id.bitwiseXOR(-(2**63))), 16, "0"), lit("-"))
    return records.withColumn(
        "key", concat(sort_prefix, F.hex(xxhash64("url", "digest")))
    )


def _find_revisits(metadata: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return the ``key`` of each revisit record and the ``original`` page it duplicates."""
    candidates = metadata.where(col("size") >= revisit_bytes)
    original = F.max(struct("key", "page_id", "url")).alias("original")
    originals = (
        candidates.groupBy("digest")
        .agg(original, F.count("*").alias("pages"))
        .where("pages > 1")
    )
    duplicates = lookup_join(
        candidates, originals, "digest", condition=col("key") != col("original.key")
    )
    return duplicates.select("key", "original").distinct()


def _shard_bounds(metadata: DataFrame, num_shards: int) -> list[str]:
    """Return the maximum key of every shard except the last, using exact cumulative sizes instead of sampling."""
    sizes = metadata.groupBy("key").agg(F.sum(col("size") + HEADER_BYTES).alias("size"))
    shard_bytes = greatest(
        ceil(col("total_size") / num_shards), lit(SMALLEST_SHARD_BYTES)
    )
    shard = floor((col("running_size") - col("size")) / shard_bytes)
    upper_bounds = (
        with_running_aggregates(sizes, [], ["key"], ["size"])
        .groupBy(shard)
        .agg(F.max("key"))
    )
    return sorted(key for _, key in upper_bounds.collect())[:-1]


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_shard_files(
    uri: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _file_system(uri)
    compress = partial(
        zlib.compress, level=layout.compression_level, wbits=zlib.MAX_WBITS | 16
    )
    for shard, rows in groupby(iter_rows(batches), itemgetter(0)):
        members = map(compress, _build_page_records(rows, layout.date))
        next_member = next(members, None)
        file_numbers = count()
        while next_member:
            name = f"pages-{shard:06}-{next(file_numbers):05}.warc.gz"
            temp_path = f"{folder}/{name}.{uuid4().hex}.open"
            warcinfo = compress(_build_warcinfo_record(name, layout.date))
            checksum = hashlib.sha256(warcinfo)
            size = len(warcinfo)
            num_records = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                stream.write(warcinfo)
                while next_member and (
                    not num_records or size + len(next_member) <= layout.file_bytes
                ):
                    stream.write(next_member)
                    checksum.update(next_member)
                    size, num_records, next_member = (
                        size + len(next_member),
                        num_records + 1,
                        next(members, None),
                    )
            fs.move(temp_path, f"{folder}/{name}")
            entry = (name, shard, num_records, size, checksum.hexdigest())
            yield pa.record_batch([[value] for value in entry], schema=MANIFEST_SCHEMA)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warc_format.record_id(f"{date}/{filename}"),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.format_record(
        fields, b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_records(rows: Iterable[tuple], date: str) -> Iterator[bytes]:
    revisit_key = original = previous_key = None
    occurrence = 0
    for _, key, revisit_marker, page_id, url, payload in rows:
        if revisit_marker is not None:
            revisit_key, original = key, revisit_marker
            continue
        is_revisit = key == revisit_key
        occurrence = occurrence + 1 if key == previous_key else 0
        previous_key = key
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": warc_format.record_id(f"{date}/{key}/{occurrence}"),
            "WARC-Date": date,
            "WARC-Target-URI": _encode_target_uri(url),
            "WARC-Payload-Digest": warc_format.labelled_digest(payload),
            "Content-Type": "application/http; msgtype=response",
            PAGE_ID: page_id,
            PAYLOAD_LENGTH: len(payload),
        }
        if is_revisit:
            fields |= {
                "WARC-Profile": warc_format.REVISIT_PROFILE,
                "WARC-Refers-To": warc_format.record_id(f"{date}/{original['key']}/0"),
                "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
                "WARC-Refers-To-Date": date,
                REFERS_TO_PAGE: original["page_id"],
            }
        http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        yield warc_format.format_record(
            fields, http_header.encode() + (b"" if is_revisit else payload)
        )


def _encode_target_uri(url: bytes) -> str:
    return (
        _UNSAFE_URL_CHARS.sub(
            lambda match: quote(match[0]), url.decode(errors="replace")
        )
        or PLACEHOLDER_URL
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per published ``file`` with its ``shard``, number of page ``records``, ``bytes`` and ``sha256``."""
    if not Folder(spark, folder).exists(MANIFEST):
        raise ArchiveError(
            f"{folder} has no manifest, so its archives were never published."
        )
    return spark.read.json(f"{folder}/{MANIFEST}", from_arrow_schema(MANIFEST_SCHEMA))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the published files and return one row per page record, validated against its digests.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload. A revisit record has a null
    ``payload``, and ``refers_to`` holds the page id of the original response.
    """
    prepare_session(spark)
    manifest = read_manifest(spark, folder).select("file", "records")
    repartitioned = manifest.repartition(
        max(1, min(manifest.count(), get_shuffle_partitions(spark)))
    )
    return repartitioned.mapInArrow(
        partial(_read_files, Folder(spark, folder).uri),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _file_system(uri)
    for name, remaining_records in iter_rows(batches):
        with fs.open_input_stream(
            f"{folder}/{name}", compression=None
        ) as raw, gzip.open(raw) as stream:
            records = warc_format.parse_records(stream)
            rows = (
                _parse_page_record(name, fields, block)
                for fields, block in records
                if fields["WARC-Type"] != "warcinfo"
            )
            for batch in batch_by_size(
                rows, lambda row: len(row[-1] or b"") + HEADER_BYTES, 4 << 20
            ):
                remaining_records -= len(batch)
                yield pa.record_batch(list(zip(*batch)), schema=RECORD_SCHEMA)
        if remaining_records:
            raise ArchiveError(
                f"{name} does not have the number of records that the manifest states."
            )


def _parse_page_record(filename: str, fields: dict[str, str], block: bytes) -> tuple:
    record_type = fields["WARC-Type"]
    digest = warc_format.hex_digest(fields["WARC-Payload-Digest"])
    payload = block.partition(b"\r\n\r\n")[2] if record_type == "response" else None
    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
        raise ArchiveError(
            f"The payload of record {fields['WARC-Record-ID']} does not match its digest."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in (PAGE_ID, REFERS_TO_PAGE)
    )
    return (
        page_id,
        fields["WARC-Target-URI"],
        record_type,
        refers_to,
        int(fields[PAYLOAD_LENGTH]),
        digest,
        filename,
        payload,
    )
