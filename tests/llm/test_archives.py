"""Round-trip tests for ARC v1 and v2 to WARC conversion. Records are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from firmlake.llm.archives.arc import CorruptSegment, read_arc
from firmlake.llm.archives.convert import convert_archives
from firmlake.llm.archives.streams import reading
from firmlake.llm.archives.warc import read_warc, serialize_record

HTTP_OK_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
FORGED_RECORD = b"\nhttp://forged.example/ 192.0.2.9 20000101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\xff\x00"


def make_arc_record(
    version, url, block, date="20010203040506", content_type="text/html"
):
    extra = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{extra} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_header(version):
    return make_arc_record(
        version,
        "filedesc://old.arc",
        b"%d 0 Test Crawl\nURL IP-address\n" % version,
        "19990101000000",
    )


def convert(spark, tmp_path, archives, output="out put", **options):
    source = tmp_path / "old crawl"
    source.mkdir(exist_ok=True)
    for name, content in archives.items():
        (source / name).write_bytes(content)
    manifest = convert_archives(
        spark, str(source), str(tmp_path / output), **options
    ).collect()
    return manifest, read_warc(spark, str(tmp_path / output)).collect()


def test_both_versions_round_trip(spark, tmp_path):
    large_payload = bytes(range(256)) * 20_000
    v1_records = [
        make_arc_header(1),
        make_arc_record(
            1,
            "http://a.example/with space/é",
            HTTP_OK_HEADERS + FORGED_RECORD,
            "200102030405",
            "text/html; charset=x",
        ),
        make_arc_record(
            1,
            "dns:a.example",
            b"a.example. 60 IN A 192.0.2.1",
            "20019999000000",
            "text/dns",
        ),
    ]
    v2_records = [
        make_arc_header(2),
        make_arc_record(
            2,
            "http://b.example/",
            b"HTTP/1.0 200 OK\n\n" + large_payload,
            "20020304050607890",
        ),
        make_arc_record(2, "ftp://b.example/empty", b"", "20020304", "no-type"),
    ]
    archives = {
        "one 1.arc": b"".join(v1_records),
        "two.arc.gz": b"".join(map(gzip.compress, v2_records)),
        "notes.txt": b"x",
    }
    manifest, rows = convert(spark, tmp_path, archives)
    assert sorted(row[2:] for row in manifest) == [(3, 0, 0, 0, None)] * 2
    assert {
        (row.url, row.record_type, row.date, row.payload) for row in rows if row.url
    } == {
        (
            "http://a.example/with%20space/%C3%A9",
            "response",
            "2001-02-03T04:05:00Z",
            FORGED_RECORD,
        ),
        (
            "dns:a.example",
            "response",
            "2001-02-03T04:05:00Z",
            b"a.example. 60 IN A 192.0.2.1",
        ),
        ("http://b.example/", "response", "2002-03-04T05:06:07Z", large_payload),
        ("ftp://b.example/empty", "resource", "2002-03-04T00:00:00Z", b""),
    }
    assert len({row.record_id for row in rows if row.intact}) == 6
    for row in rows:
        if row.record_type == "warcinfo":
            assert b"arc-origin: Test Crawl\r\n" in row.payload
        else:
            assert (
                row.payload_digest
                == "sha1:"
                + base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
            )

    convert(spark, tmp_path, archives, output="again")
    for name in ("one 1.warc", "two.warc.gz"):
        assert (tmp_path / "again" / name).read_bytes() == (
            tmp_path / "out put" / name
        ).read_bytes()
    with pytest.raises(FileExistsError):
        convert(spark, tmp_path, archives)


def test_deduplicates_payloads_across_files(spark, tmp_path, salted_joins):
    def make_capture(version, page_id, payload):
        return make_arc_record(
            version,
            f"http://c.example/{page_id:02}",
            HTTP_OK_HEADERS + payload,
            f"200101{28 - page_id:02}000000",
        )

    concatenated = (
        make_arc_header(1)
        + make_capture(1, 1, b"same")
        + make_arc_header(2)
        + make_capture(2, 20, b"same") * 2
    )
    other_records = [
        make_capture(1, page_id, payload)
        for page_id in range(2, 12)
        for payload in (b"same", b"x")
    ]
    archives = {
        "a.arc": concatenated,
        "b.arc.gz": gzip.compress(b"".join(other_records)),
    }
    _, rows = convert(
        spark, tmp_path, archives, priority=F.col("url"), min_payload_bytes=2
    )
    (canonical,) = [row for row in rows if row.payload == b"same"]
    revisits = [row for row in rows if row.record_type == "revisit"]
    assert canonical.url == "http://c.example/20"
    assert len(revisits) == 12
    assert {
        (row.refers_to, row.payload_digest, row.http_headers, row.payload)
        for row in revisits
    } == {
        (canonical.record_id, canonical.payload_digest, HTTP_OK_HEADERS.decode(), b"")
    }
    assert sum(row.payload == b"x" for row in rows) == 10


def test_reports_corruption_and_preserves_valid_records(spark, tmp_path):
    pages = [
        make_arc_record(
            1, f"http://d.example/{page_id}", HTTP_OK_HEADERS + b"page %d" % page_id
        )
        for page_id in range(5)
    ]
    archives = {
        "junk.arc": make_arc_header(1)
        + pages[0]
        + b"junk\nmore junk\n"
        + pages[1]
        + pages[2][:-4],
        "cut.arc.gz": gzip.compress(pages[3]) + gzip.compress(pages[4])[:30],
    }
    manifest, rows = convert(spark, tmp_path, archives)
    assert sorted((row.records, row.cut_short, row.damaged) for row in manifest) == [
        (1, 0, 1),
        (4, 1, 1),
    ]
    assert {(row.payload, row.truncated) for row in rows if row.url} == {
        (b"page 0", None),
        (b"page 1", None),
        (b"pag", "unspecified"),
        (b"page 3", None),
    }


@pytest.mark.parametrize("size", [40, 8_100, 100_000])
def test_corrupt_gzip_member_affects_only_its_own_record(tmp_path, size):
    rng = Random(size)
    blocks = [HTTP_OK_HEADERS + rng.randbytes(size).hex().encode() for _ in range(4)]
    first, second, *rest = (
        gzip.compress(make_arc_record(2, "http://e.example/", block))
        for block in blocks
    )
    for offset in (0, len(second) - 5, *rng.sample(range(10, len(second) - 9), 30)):
        corrupted = (
            second[:offset] + bytes([second[offset] ^ 0xFF]) + second[offset + 1 :]
        )
        file = tmp_path / f"{offset}.arc.gz"
        file.write_bytes(
            b"".join(
                [gzip.compress(make_arc_header(2)), first, corrupted, *rest, bytes(20)]
            )
        )
        with reading(file.as_uri()) as stream:
            parsed_blocks = [
                None if isinstance(record, CorruptSegment) else record.block
                for record in read_arc(stream)
            ]
        assert parsed_blocks[1:] == [blocks[0], None, *blocks[2:]]


@pytest.mark.parametrize("packing", ["plain", "whole", "by record"])
@pytest.mark.parametrize("error", [-20, -1, 2, 10, 70, 1_000, 10**15])
def test_incorrect_length_affects_only_its_own_record(tmp_path, packing, error):
    blocks = [HTTP_OK_HEADERS + b"page %02d" % page_id for page_id in range(100)]
    records = [
        make_arc_header(1),
        *(make_arc_record(1, "http://f.example/", block) for block in blocks),
    ]
    for index in (2, 50):
        records[index] = records[index].replace(
            b" %d\n" % len(blocks[0]), b" %d\n" % (len(blocks[0]) + error)
        )
    content = b"".join(
        map(gzip.compress, records) if packing == "by record" else records
    )
    file = tmp_path / "wrong.arc"
    file.write_bytes(gzip.compress(content) if packing == "whole" else content)
    with reading(file.as_uri()) as stream:
        parsed = list(read_arc(stream))
    expected = [blocks[0], None, *blocks[2:49], None, *blocks[50:]]
    assert [
        None if isinstance(record, CorruptSegment) else record.block
        for record in parsed[1:]
    ] == expected
    assert [record.offset for record in parsed[1:]] == list(
        accumulate(map(len, records[:-1]))
    )


def test_length_spanning_next_gzip_member_is_reported_as_corrupt(spark, tmp_path):
    first, second = (
        make_arc_record(
            1, f"http://g.example/{page_id}", HTTP_OK_HEADERS + b"%d" % page_id
        )
        for page_id in (1, 2)
    )
    corrupted = first.replace(
        b" %d\n" % (len(HTTP_OK_HEADERS) + 1),
        b" %d\n" % (len(HTTP_OK_HEADERS) + 2 + len(second)),
    )
    (manifest,), rows = convert(
        spark, tmp_path, {"g.arc.gz": gzip.compress(corrupted) + gzip.compress(second)}
    )
    assert (manifest.damaged, manifest.first_damage) == (
        1,
        "at byte 0: the declared length is wrong",
    )
    assert [row.payload for row in rows] == [b"2"]


def test_reads_archive_larger_than_one_arrow_batch(spark, tmp_path):
    member = gzip.compress(serialize_record({"WARC-Type": "resource"}, bytes(9 << 20)))
    (tmp_path / "large.warc.gz").write_bytes(member * 256)
    totals_df = read_warc(spark, str(tmp_path)).selectExpr(
        "count_if(intact)", "sum(length(payload))"
    )
    assert totals_df.first() == (256, 256 * 9 << 20)


def test_no_archives(spark, tmp_path):
    assert convert(spark, tmp_path, {}) == ([], [])
