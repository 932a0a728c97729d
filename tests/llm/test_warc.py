"""Tests for writing and reading WARC archives, using synthetic pages."""

import gzip
import hashlib
import random
import re

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import frame, random_text
from tests.support import sort_rows, collect_sorted
from tillhouse.llm.warc import ArchiveLayout, read_archives, write_archives
from tillhouse.llm.warc_format import ArchiveError

PAGE_SCHEMA = "page_id long, url string, html string"


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    header_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [
        (-5, "u:1", large_html),
        (9, "u:2", large_html),
        (3, None, large_html),
        (3, None, large_html),
        (None, "u:3", large_html),
    ]
    rows += [
        (10, "u:4", small_html),
        (11, "u:5", small_html),
        (12, "u:\r\n é", header_like_html),
    ]
    rows += [(13, "u:6", None), (14, "u:7", "ab" * 10**6)]
    write_archives(
        frame(spark, rows, PAGE_SCHEMA).selectExpr(
            "*", "1 as key", "2 as payload", "3 as shard"
        ),
        str(tmp_path),
    )

    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 9
        target_uri = (url or "about:blank").replace("\r\n ", "%0D%0A%20")
        type_and_reference = ("revisit", 9) if is_revisit else ("response", None)
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (
                page_id,
                target_uri,
                *type_and_reference,
                len(payload),
                digest,
                None if is_revisit else payload,
            )
        )
    assert collect_sorted(
        read_archives(spark, str(tmp_path)).drop("file")
    ) == sort_rows(expected)

    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    record_ids = re.findall(rb"WARC-Record-ID: (\S+)", content)
    assert len(set(record_ids)) == len(record_ids)
    assert set(re.findall(rb"WARC-Refers-To: (\S+)", content)) < set(record_ids)


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    rng = random.Random(0)
    rows = [
        (page_id, f"u:{page_id}", random_text(rng, 200) * 8)
        for page_id in rng.sample(range(-150, 150), 300)
    ]
    pages_df = frame(spark, rows, PAGE_SCHEMA)
    layout = ArchiveLayout(shards=3, file_bytes=30_000)
    manifest = collect_sorted(write_archives(pages_df, str(tmp_path / "one"), layout))
    assert manifest == collect_sorted(
        write_archives(pages_df.repartition(5), str(tmp_path / "other"), layout)
    )
    assert {shard for _, shard, *_ in manifest} == {0, 1, 2} and len(manifest) > 6

    page_ids = []
    for file_name, _, _, size, checksum in manifest:
        content = (tmp_path / "one" / file_name).read_bytes()
        assert (
            len(content) == size <= 30_000
            and hashlib.sha256(content).hexdigest() == checksum
        )
        page_ids += map(int, re.findall(rb"X-Page-Id: (\S+)", gzip.decompress(content)))
    assert page_ids == list(range(-150, 150))
    assert not list(tmp_path.rglob("*.open"))


def test_read_rejects_unpublished_and_corrupt_archives(spark, tmp_path):
    pages_df = frame(spark, [(1, "u:1", "<p>first</p>")], PAGE_SCHEMA)
    # Simulate a partial file left behind by a lost task.
    (tmp_path / "pages-000000-00000.warc.gz.lost.open").write_bytes(b"half")
    with pytest.raises(ArchiveError, match="never published"):
        read_archives(spark, str(tmp_path))

    ((file_name, *_),) = collect_sorted(write_archives(pages_df, str(tmp_path)))
    assert read_archives(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))

    # Deliberately corrupt the payload.
    content = gzip.decompress((tmp_path / file_name).read_bytes())
    (tmp_path / file_name).write_bytes(
        gzip.compress(content.replace(b"first", b"worst"))
    )
    with pytest.raises(PythonException, match="does not match"):
        read_archives(spark, str(tmp_path)).collect()
