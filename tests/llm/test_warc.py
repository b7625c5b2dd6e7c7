"""Damaged archives here are made up: bytes of good ones are overwritten."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

from starhouse.llm.warc import read_archives, salvage, write_pages

BIG = "<p>ä</p>\r\n\r\nWARC/1.1\r\n" * 80


def record(body: bytes) -> bytes:
    return (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Block-Digest: sha1:{hashlib.sha1(body).hexdigest()}\r\n"
            f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"


def test_pages_come_back_with_revisits(spark, tmp_path):
    rows = [(1, "http://a/ b", BIG), (7, None, BIG), (3, "u", BIG), (4, "u", None), (5, "u", ""), (6, "u", "small"),
            (8, "u", "small"), (None, "u", BIG), (9, "u", "x" * 5000)]
    write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w")
    got = read_archives(spark, f"{tmp_path}/w").collect()
    assert all(r.gap is None for r in got)
    seen = Counter((r.headers["warc-record-id"], r.headers["warc-type"], r.headers.get("warc-refers-to"),
                    bytes(r.payload).decode(), int(r.headers["http-content-length"])) for r in got)
    want = Counter()
    for page, _, html in rows:
        again = html == BIG and page != 7
        want[f"<urn:page:{'' if page is None else page}>", "revisit" if again else "response",
             "<urn:page:7>" if again else None, "" if again else html or "", len((html or "").encode())] += 1
    assert seen == want


def test_no_pages(spark, tmp_path):
    write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/w")
    assert read_archives(spark, f"{tmp_path}/w").count() == 0


def test_records_after_damage_are_recovered():
    parts = [record(f"body {i}".encode() * 20) for i in range(5)]
    data = bytearray(b"".join(parts))
    second, fourth = len(parts[0]), sum(map(len, parts[:3]))
    data[second + len(parts[1]) - 20] ^= 1  # the block no longer matches its digest
    data[fourth:fourth + 8] = b"XXXX/1.1"
    found = list(salvage(bytes(data)))
    assert [f[4] for f in found if f[2] is None] == [f"body {i}".encode() * 20 for i in (0, 2, 4)]
    assert [f[:3] for f in found if f[2]] == [(second, len(parts[1]), "block digest differs"),
                                              (fourth, len(parts[3]), "no version line")]
    assert sum(f[1] for f in found) == len(data)


def test_truncated_and_foreign_bytes_are_gaps():
    whole = record(b"abc")
    assert [(f[0], f[1], f[2] is None) for f in salvage(b"junk\n" + whole + whole[:-9])] == [
        (0, 5, False), (5, len(whole), True), (5 + len(whole), len(whole) - 9, False)]
    assert list(salvage(b"")) == []


def test_compressed_members_are_salvaged(spark, tmp_path):
    members = [gzip.compress(record(f"body {i}".encode() * 50)) for i in range(4)]
    broken = bytearray(members[1])
    broken[30] ^= 255
    Path(tmp_path, "a.warc.gz").write_bytes(members[0] + bytes(broken) + members[2] + members[3])
    rows = read_archives(spark, str(tmp_path)).orderBy("start").collect()
    assert [bytes(r.payload)[:6] if r.payload else r.gap[:11] for r in rows] == [b"body 0", "gzip member", b"body 2", b"body 3"]
    assert (rows[1].start, rows[1].length) == (len(members[0]), len(members[1]))


def test_large_files_are_read_as_a_stream(spark, tmp_path):
    bodies = [bytes(range(256)) * i + b"\xff\n\r\n\r\nWARC/1.1\r\n" for i in range(60)]
    damaged = bytearray(b"".join(map(record, bodies)))
    damaged[5000] ^= 1
    members = b"".join(gzip.compress(record(b)) for b in bodies)
    Path(tmp_path, "a b.warc").write_bytes(bytes(damaged))
    Path(tmp_path, "cut.warc").write_bytes(bytes(damaged[:-7]))
    Path(tmp_path, "c.warc.gz").write_bytes(members + b"junk" + members)
    rows = lambda **how: Counter((r.file, r.start, r.length, r.gap, r.payload and bytes(r.payload))
                                 for r in read_archives(spark, str(tmp_path), **how).collect())
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        assert rows(whole_bytes=0) == rows()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert sum(r[3] is None for r in rows(whole_bytes=0)) == 59 + 58 + 60 * 2


def test_a_stream_gives_what_the_whole_file_gives():
    data = bytearray(b"foreign bytes " * 9 + b"\n" + b"".join(record(b"x" * i + b"\nWARC/1.1\r\n") for i in range(0, 300, 7)))
    data[1000] ^= 1
    data[3000:3008] = b"XXXX/1.1"
    packed = b"junk" + b"".join(gzip.compress(record(b"%d" % i * i)) for i in range(40)) + b"tail"
    for whole in (bytes(data), bytes(data[:-5]), packed, b"nothing to find" * 20):
        for size in (1, 3, 64, 1000):
            pieces = [whole[i:i + size] for i in range(0, len(whole), size)]
            assert list(salvage(b"", pieces, window=size)) == list(salvage(whole))


def test_files_have_a_bounded_size(spark, tmp_path):
    pages = spark.range(400).selectExpr("id page_id", "'u' url", "repeat(cast(id as string), 1000) html").coalesce(1)
    write_pages(pages, f"{tmp_path}/w", file_bytes=100_000)
    sizes = [p.stat().st_size for p in Path(tmp_path, "w").glob("part-*")]
    assert len(sizes) > 10 and max(sizes) < 130_000
    assert read_archives(spark, f"{tmp_path}/w").where("gap is null").count() == 400


def test_digests_in_base32_and_upper_case_are_checked():
    body = b"some body" * 9
    sha1 = hashlib.sha1(body)
    for digest in (base64.b32encode(sha1.digest()).decode(), sha1.hexdigest().upper()):
        good = record(body).replace(sha1.hexdigest().encode(), digest.encode())
        assert [f[2] for f in salvage(good)] == [None]
        assert [f[2] for f in salvage(good.replace(b"some", b"same", 1))] == ["block digest differs"]
