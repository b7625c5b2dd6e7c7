"""Web archives: writing WARC/1.1 records with Spark and reading damaged files.

Pages are written as plain WARC files through Spark's text writer, whose line
separator is the blank lines that end a record, so any store that Spark
reaches will do.  A payload that occurs again is written once; later records
refer to it.  The reader checks each record's length, end and block digest.
After a failed check it searches for the next version line (or, in a
compressed file, the next valid gzip member), goes on from there, and reports
the skipped bytes as a gap.  Large files are read as a stream, so only a record
(or an unpacked gzip member) has to fit in memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import read_table, stored
from starhouse.sources.shared import scratch_path

VERSION = b"WARC/1."
END = "\r\n\r\n"
MEMBER = b"\x1f\x8b\x08"
PIECE = "file string, size long, block long, number long, content binary"
PIECE_ARROW = pa.schema([("file", pa.string()), ("size", pa.int64()), ("block", pa.int64()), ("number", pa.int64()),
                         ("content", pa.binary())])
RECORD = "file string, start long, length long, gap string, headers map<string,string>, payload binary"
RECORD_ARROW = pa.schema([("file", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("gap", pa.string()),
                          ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])


def write_pages(pages: DataFrame, path: str, page: str = "page_id", url: str = "url", html: str = "html",
                min_revisit_bytes: int = 1000, file_bytes: int = 1 << 26) -> None:
    """Write one record per row of ``pages`` as WARC files in the new folder
    ``path``.  Of equal payloads of at least ``min_revisit_bytes``, the one
    with the largest page id is a response and the others revisit it; rows that
    share that id and payload are all responses, as are pages without an id
    whose payload no page with an id has.  A missing page is an empty payload.
    Files have about ``file_bytes`` or less, if their pages are of average size."""
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page).alias("page"), F.coalesce(F.col(url), F.lit("about:blank")).alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("bytes"))
    # only digests are compared; the pages themselves are not shuffled when few payloads repeat
    repeats = stored(rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("sha1").agg(
        F.max("page").alias("first"), F.count("*").alias("n")).where("n > 1").select(
        F.col("sha1").alias("_sha1"), "first"), "repeated-payloads")
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("first").isNotNull() & ~F.col("page").eqNullSafe(F.col("first"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    joined = rows.join(repeats, (F.col("sha1") == F.col("_sha1")) & (F.col("bytes") >= min_revisit_bytes), "left")
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", record_id(F.col("page"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_id(F.col("first"))),
                                 F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))
               ).otherwise(F.lit("")),
        line("WARC-Date", F.lit("1970-01-01T00:00:00Z")), F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        line("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1(F.col("block")))),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"))
    # a record has some 600 bytes besides its page
    mean = (rows.agg(F.avg("bytes")).first()[0] or 0) + 600
    joined.withColumn("block", block).select(F.concat(head, F.col("block")).alias("value")).write.option(
        "lineSep", END).option("maxRecordsPerFile", max(1, int(file_bytes / mean))).text(path)


class CutOff(ValueError):
    """A failed check that may pass once more of the file is there."""


def next_start(data: bytes, at: int, mark: bytes) -> int:
    """Where ``mark`` next begins at or after ``at``, or the end of the data.
    A version line counts only at the start of a line."""
    while (at := data.find(mark, at)) >= 0:
        if mark != VERSION or at == 0 or data[at - 1:at] == b"\n":
            return at
        at += 1
    return len(data)


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record at ``at``; raises ValueError with
    the failed check."""
    if not re.match(rb"WARC/1\.[01]\r\n", data[at:at + 10]):
        raise (ValueError if len(data) - at >= 10 else CutOff)("no version line")
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        raise CutOff("headers do not end")
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start, size = end + 4, int(headers["content-length"])
    if size >= 1 << 31:
        raise ValueError("block is too large for a row")
    if data[start + size:start + size + 4] != b"\r\n\r\n":
        raise (ValueError if len(data) >= start + size + 4 else CutOff)("length does not fit")
    block = data[start:start + size]
    # SHA-1 is written in base32 or in hex digits, of either case
    digest = re.fullmatch(r"(?i)sha1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", headers.get("warc-block-digest", ""), re.ASCII)
    if digest and hashlib.sha1(block).digest() != (
            bytes.fromhex(digest[1]) if digest[1] else base64.b32decode(digest[2], casefold=True)):
        raise ValueError("block digest differs")
    return headers, block, start + size + 4


def read_member(data: bytes, at: int) -> tuple[bytes, int]:
    """The gzip member at ``at``, unpacked, and its end."""
    if data[at:at + 3] != MEMBER:
        raise (ValueError if len(data) - at >= 3 else CutOff)("no gzip member")
    unpack, plain = zlib.decompressobj(31), []
    while not unpack.eof:
        # piece by piece, as a file has many members and the rest of it would be copied for each
        piece = data[at:at + (1 << 16)]
        if not piece:
            raise CutOff("gzip member does not end")
        try:
            plain.append(unpack.decompress(piece))
        except zlib.error as e:
            raise ValueError(f"gzip member: {e}") from e
        at += len(piece)
    return b"".join(plain), at - len(unpack.unused_data)


def salvage(data: bytes, rest: Iterable[bytes] = (), window: int = 1 << 24
            ) -> Iterator[tuple[int, int, str | None, dict[str, str] | None, bytes | None]]:
    """(start, length, gap, headers, block) for every record and every gap, in
    order; ``gap`` names the failed check and is None for records.  Positions
    are those in the file, so records of one gzip member share its bytes.

    ``rest`` has the pieces of the file that follow ``data``.  They are taken
    as needed, about ``window`` bytes at a time."""
    rest, base, at = iter(rest), 0, 0
    gap, why = None, ""

    def grow() -> bool:
        """Drop what lies before ``at``, except the byte that tells whether a
        line starts there, and at least double what is left."""
        nonlocal data, base, at
        drop = max(at - 1, 0)
        parts, least = [data[drop:]], max(window, len(data) - drop)
        for piece in rest:
            parts.append(piece)
            least -= len(piece)
            if least <= 0:
                break
        if len(parts) > 1:
            data, base, at = b"".join(parts), base + drop, at - drop
        return len(parts) > 1

    def seek(mark: bytes) -> None:
        """Go to where ``mark`` next begins, or to the end of the file."""
        nonlocal at
        while (found := next_start(data, at, mark)) == len(data):
            at = max(at, len(data) - len(mark) + 1)  # the mark may be cut off here
            if not grow():
                break
        at = found

    if not data:
        grow()
    while data[:2] != MEMBER[:2] and VERSION not in data and MEMBER not in data:
        gap, why, at = 0, "no version line", max(0, len(data) - len(VERSION) + 1)
        if not grow():
            break
    packed = data[:2] == MEMBER[:2] or VERSION not in data[:1 << 16] and MEMBER in data
    mark = MEMBER if packed else VERSION
    if gap is not None:
        why = "no gzip member" if packed else why
        seek(mark)
    while at < len(data) or grow():
        try:
            if packed:
                plain, end = read_member(data, at)
                records = list(salvage(plain))
                if records and all(r[2] for r in records):
                    raise ValueError(records[0][2])
            else:
                headers, block, end = parse_record(data, at)
                records = [(0, 0, None, headers, block)]
        except ValueError as e:
            if isinstance(e, CutOff) and grow():
                continue
            if gap is None:
                gap, why = base + at, str(e)
            at += 1
            seek(mark)
            continue
        if gap is not None:
            yield gap, base + at - gap, why, None, None
            gap = None
        yield from ((base + at, end - at, *r[2:]) for r in records)
        at = end
    if gap is not None and base + len(data) > gap:
        yield gap, base + len(data) - gap, why, None, None


def file_pieces(spark: SparkSession, path: str, above: int) -> DataFrame:
    """The files under ``path`` of more than ``above`` bytes in pieces, with the
    pieces of a file in order in one partition.  Spark's text reader gives the
    bytes of each line as they are and has no limit on the size of a file."""
    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            places = zip(*(batch.column(i).to_pylist() for i in range(3)))
            lines = iter(batch.column(3).to_pylist())
            for place, same in groupby(places):
                content = b"".join(chain.from_iterable((next(lines), b"\n") for _ in same))
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*place, number, content), PIECE_ARROW)],
                                                 schema=PIECE_ARROW)
                number += 1

    # gzip files are to be unpacked member by member, not by the text reader; builds of Hadoop differ in the option's name
    raw = {"io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"} | {
        f"{prefix}io.compress.passthrough.extension": ".gz" for prefix in ("", "org.apache.hadoop.shaded.")}
    lines = spark.read.options(lineSep="\n", **raw).text(path).where(F.col("_metadata.file_size") > above).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start", F.col("value").cast("binary"))
    return lines.mapInArrow(join_lines, PIECE).repartition("file").sortWithinPartitions("file", "block", "number")


def read_archives(spark: SparkSession, path: str, whole_bytes: int = 1 << 27) -> DataFrame:
    """Records and gaps of all WARC files under ``path``, plain or compressed:
    ``file``, ``start``, ``length``, ``gap`` (the failed check of quarantined
    bytes, else null), ``headers`` (names in lower case) and ``payload`` (the
    block without its HTTP headers).  Each file is parsed by one task: at once
    if it has at most ``whole_bytes``, else as a stream."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from tables(file, salvage(content.as_py() or b""))

    def read_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((*(batch.column(i)[row].as_py() for i in (0, 1)), batch.column(4)[row])
                  for batch in batches for row in range(batch.num_rows))
        for (file, size), same in groupby(pieces, lambda piece: piece[:2]):
            yield from tables(unquote(file), salvage(b"", cut((content.as_py() for *_, content in same), size)))

    def cut(pieces: Iterator[bytes], size: int) -> Iterator[bytes]:
        """The pieces without the line end that was added to an open last line."""
        for piece in pieces:
            yield piece[:size]
            size -= len(piece)

    def tables(file: str, found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for start, length, gap, headers, block in found:
            http = headers is not None and headers.get("content-type", "").startswith("application/http")
            if http:
                top, _, block = block.partition(b"\r\n\r\n")
                size = re.search(rb"(?im)^content-length:\s*(\d+)", top)
                headers |= {"http-content-length": size[1].decode()} if size else {}
            rows.append((file, start, length, gap, headers and list(headers.items()), block))
            held += length
            if held > 1 << 23:
                yield table(rows)
                rows, held = [], 0
        yield table(rows)

    def table(rows: list) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(RECORD_ARROW)
        return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, RECORD_ARROW)],
                                          schema=RECORD_ARROW)

    files = spark.read.format("binaryFile").load(path).where(F.col("length") <= whole_bytes).select("path", "content")
    return files.mapInArrow(read, RECORD).unionByName(
        file_pieces(spark, path, whole_bytes).mapInArrow(read_stream, RECORD))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    path = scratch_path(spark, "warc")
    write_pages(read_table(spark, folder, "pages").select("page_id", "url", "html"), path)
    h = lambda name: F.col("headers")[name]
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1)
    number = lambda c: F.when(page(c) != "", page(c).cast("long"))
    return read_archives(spark, path).where("gap is null").select(
        number(h("warc-record-id")).alias("page_id"), h("http-content-length").cast("long").alias("payload_bytes"),
        F.substring(h("warc-payload-digest"), 6, 40).alias("payload_digest"), h("warc-type").alias("record_type"),
        number(h("warc-refers-to")).alias("refers_to"))
