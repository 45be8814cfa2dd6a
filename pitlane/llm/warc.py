"""Write web pages as WARC archives, read archives, and index their captures in order."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlane.llm.batches import written

FILE_BYTES = 64 << 20
RANGE_ROWS = 250_000
RUN_ROWS = 100_000
SAMPLED_PER_RANGE = 10
#: A gzip stream of nothing. It parts the records, each of which is a stream of its own.
EMPTY_STREAM = gzip.compress(b"", mtime=0).decode("latin-1")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_CHARACTERS = "%/:?#[]@!$&'()*+,;=~|^`{}\"<>\\"
CAPTURE = (
    "record_id string, url string, url_key string, date timestamp, record_type string, refers_to string, "
    "payload_bytes bigint, payload_digest string, intact boolean, file string, offset bigint")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str | None) -> str:
    """Key that sorts pages of a site together: host parts reversed, then path and query."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").split(".")
    except ValueError:
        return url or ""
    return ",".join(reversed(host)) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def record(page_id: str | None, url: str | None, date: datetime, refers_to: str | None, payload: bytes) -> bytes:
    """One WARC record of a page: a response, or a revisit of an earlier record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{quote(page_id or '', safe='')}>",
        f"WARC-Date: {date.replace(tzinfo=None).isoformat(timespec='microseconds')}Z",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=URL_CHARACTERS)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{quote(refers_to, safe='')}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def with_original(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``: the smallest id with the same payload, null for that page itself.

    Payloads that make up over a thousandth of all rows are at most a
    thousand, so these are broadcast; rows of one payload never meet in one
    task unless they are fewer than that.
    """
    groups = written(pages.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "payloads")
    rows = groups.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = groups.where(F.col("n") > rows / 1000).select("digest", F.col("first").alias("common"))
    rare = groups.where(F.col("n") <= rows / 1000).select(F.col("digest").alias("key"), "first")
    spread = F.unhex(F.sha1(F.concat("digest", F.coalesce(F.col("id").cast("string"), F.lit("")).cast("binary"))))
    marked = pages.join(F.broadcast(common), "digest", "left")
    joined = marked.withColumn("key", F.when(F.col("common").isNull(), F.col("digest")).otherwise(spread)).join(rare, "key", "left")
    first = F.coalesce("common", "first")
    repeats = (F.octet_length("html") >= revisit_bytes) & (F.col("id").isNull() | (F.col("id") > first))
    return joined.select("id", "url", "date", "html", F.when(repeats, first).alias("refers_to"))


def write_archives(
    pages: DataFrame, path: str, revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
    html_col: str = "html", date_col: str | None = None, file_bytes: int = FILE_BYTES,
) -> None:
    """Write one WARC record per page into a new folder, each compressed by itself.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, that
    with the smallest id is kept whole and the others are short revisits of
    it. Files hold about ``file_bytes`` of payloads, so a reader can take a
    file at a time. A null payload is an empty one, a null URL leaves the
    field out, and a page without a date gets the time of writing. Pages
    without an id revisit one that has an id, but never each other; rows that
    share id and payload are all written whole. No pages give no records.
    """
    date = F.current_timestamp() if date_col is None else F.coalesce(date_col, F.current_timestamp())
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), date.alias("date"),
        F.coalesce(html_col, F.lit("")).alias("html")).withColumn("digest", F.unhex(F.sha1("html")))
    mean = rows.agg(F.avg(F.octet_length("html"))).first()[0] or 1
    texts = with_original(rows, revisit_bytes).select(
        F.col("id").cast("string"), "url", "date", F.col("refers_to").cast("string"), "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                made = []
                for row in zip(*[column.to_pylist() for column in batch.slice(at, 256).columns]):
                    pack = zlib.compressobj(6, wbits=31)
                    made.append(pack.compress(record(*row[:4], row[4].encode())) + pack.flush())
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["value"])

    records = texts.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    records.write.options(
        lineSep=EMPTY_STREAM, encoding="ISO-8859-1", maxRecordsPerFile=max(1, int(file_bytes / max(mean, 1)))).text(path)


def streams(data: bytes) -> Iterator[tuple[int, bytes]]:
    """(offset, content) of each gzip stream of a file; an uncompressed file is one."""
    if data[:2] != b"\x1f\x8b":
        yield 0, data
        return
    rest, offset = memoryview(data), 0
    while len(rest):
        unpack, content, start = zlib.decompressobj(31), [], offset
        while not unpack.eof:
            piece = rest[offset - start : offset - start + 65_536]
            if not len(piece):
                raise ValueError("the archive breaks off")
            content.append(unpack.decompress(piece))
            offset += len(piece) - len(unpack.unused_data)
        rest = rest[offset - start :]
        yield start, b"".join(content)


def records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, fields, block) of each record; field names in lower case.

    In a file whose records are not compressed one by one, the offset is that
    of the stream that holds the record, or its own if nothing is compressed.
    """
    for start, content in streams(data):
        at = 0
        while at < len(content):
            end = content.index(b"\r\n\r\n", at)
            lines = content[at:end].decode("utf-8", "replace").split("\r\n")
            if not lines[0].startswith("WARC/"):
                raise ValueError(f"no WARC record at {start + at}")
            fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
            block = content[end + 4 : end + 4 + int(fields["content-length"])]
            yield start + at if content is data else start, fields, block
            at = end + 8 + len(block)


def _page(urn: str | None) -> str | None:
    return unquote(urn.strip("<>").removeprefix("urn:page:")) or None if urn else None


def capture(fields: dict[str, str], block: bytes) -> dict:
    """What the index says of a record; sizes and digests are those of the whole payload."""
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    whole = fields["warc-type"] == "response"
    sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    digest = payload_digest(payload) if whole else stated
    return {
        "record_id": _page(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"),
        "url_key": url_key(fields.get("warc-target-uri")), "date": datetime.fromisoformat(fields["warc-date"]).astimezone(UTC),
        "record_type": fields["warc-type"], "refers_to": _page(fields.get("warc-refers-to")),
        "payload_bytes": len(payload) if whole or not sizes else int(sizes[0]), "payload_digest": digest,
        "intact": digest == stated or not stated}


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit in the archives of a folder.

    ``intact`` is false if a payload does not have the digest that its record
    states. ``file`` and ``offset`` say where the record lies. Compressed and
    plain archives can be read; one that breaks off raises an error.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = StructType.fromDDL(CAPTURE)
    names = schema.names
    arrow = pa.schema([
        (f.name, {"bigint": pa.int64(), "boolean": pa.bool_(), "timestamp": pa.timestamp("us", "UTC")}.get(
            f.dataType.simpleString(), pa.string())) for f in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                found = [
                    {**capture(fields, block), "file": name.as_py(), "offset": offset}
                    for offset, fields, block in records(content.as_py())
                    if fields.get("warc-type") in ("response", "revisit")]
                yield pa.RecordBatch.from_pylist(found, arrow).select(names)

    return files.mapInArrow(run, schema)


def merged(runs: list[list], key=lambda row: row) -> Iterator:
    """Merge sorted runs by a loser tree.

    Each inner node keeps the run that lost there, so the next row takes one
    comparison per level on its way up from the run that gave the last one.
    """
    runs = [iter(run) for run in runs]
    losers: list[int | None] = [None] * max(1, len(runs))

    def head(i: int) -> tuple:
        row = next(runs[i], None)
        return (1, None, None) if row is None else (0, key(row), row)

    heads = [head(i) for i in range(len(runs))]

    def play(i: int) -> int | None:
        node = (i + len(runs)) // 2
        while node:
            if losers[node] is None:
                losers[node] = i
                return None
            if heads[losers[node]][:2] < heads[i][:2]:
                losers[node], i = i, losers[node]
            node //= 2
        return i

    first = [winner for i in range(len(runs)) if (winner := play(i)) is not None]
    winner = first[0] if first else None
    while winner is not None and heads[winner][0] == 0:
        yield heads[winner][2]
        heads[winner] = head(winner)
        winner = play(winner)


def _order(row: dict) -> tuple:
    """By URL key and time, then by place in the archives, so that no two captures are equal."""
    return row["url_key"], row["date"], row["file"], row["offset"]


def capture_index(captures: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """All captures in order of URL key and time, numbered by ``part`` and ``place`` in it.

    Each task sorts its captures into runs and cuts these at the same bounds;
    for every range between two bounds, one task merges the runs. Bounds come
    from a hashed sample of ten captures a range and fall inside the history
    of a URL captured very often, so no range holds much more than
    ``range_rows`` captures. Repeated captures all stay; none give no rows.
    """
    captures = written(captures, "captures")
    ranges = -(-captures.count() // range_rows)
    keys = captures.select("url_key", "date", "file", "offset")
    sample = keys.orderBy(F.xxhash64("file", "offset")).limit(SAMPLED_PER_RANGE * ranges).toArrow().to_pylist() if ranges > 1 else []
    bounds = sorted(map(_order, sample))[SAMPLED_PER_RANGE::SAMPLED_PER_RANGE]
    names = captures.columns
    packed = StructType.fromDDL(f"part int, run array<{captures.schema.simpleString()}>")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, RUN_ROWS):
                rows = sorted(batch.slice(at, RUN_ROWS).to_pylist(), key=_order)
                cuts = [0, *(bisect_left(rows, b, key=_order) for b in bounds), len(rows)]
                parts = [(i, rows[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([
                    pa.array([i for i, _ in parts], pa.int32()),
                    pa.array([run for _, run in parts], pa.list_(pa.struct(batch.schema)))], names=["part", "run"])

    def merge(group: pa.Table) -> pa.Table:
        rows = list(merged([run.as_py() for run in group["run"]], _order))
        table = pa.Table.from_pylist(rows, pa.schema(group.schema.field("run").type.value_type.fields))
        part = pa.array([group["part"][0].as_py()] * len(rows), pa.int32())
        return pa.table({"part": part, "place": pa.array(range(len(rows)), pa.int64()), **{n: table[n] for n in names}})

    out = StructType.fromDDL("part int, place bigint")
    return captures.mapInArrow(runs, packed).groupBy("part").applyInArrow(merge, StructType([*out.fields, *captures.schema.fields]))
