"""Write web pages to WARC 1.1 archives and put archived records together again.

Every page is an HTTP response whose body goes out in chunks. A response
longer than a segment is split: the first record carries segment number 1 and
``continuation`` records, which name its id as their origin, carry the rest;
the last one states the total length. A page whose payload was already
archived becomes a ``revisit`` record that refers to it and has no body.
Archives are written by Spark's text writer, with the two line ends that
close a WARC record as its line separator.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.storage import numbered, stored

RECORD_END = "\r\n\r\n"
# Smaller payloads are stored again rather than referred to.
LEAST_SHARED = 1000
SEGMENT = 1 << 16
CHUNK = 1 << 13
# Records in an archive. A task reads whole archives, which so have little more than 64 MB each.
ARCHIVE_RECORDS = 1024
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"


def plan_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Decide each page's record: ``record``, ``page_id``, ``url``, ``html``, ``digest`` and ``refers_to``.

    ``record`` is a number of its own for every row, so ``page_id`` may be null
    or repeated. Of payloads with equal digests and at least LEAST_SHARED
    bytes, the one with the largest page id is archived and the others refer to
    its record; ``refers_to`` is null for archived pages. Null html is an empty
    payload. Only ids and digests are grouped, so many copies of one page do not
    gather in a task.
    """
    rows = numbered(pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html")), "record")
    rows = rows.withColumns({"url": F.coalesce("url", F.lit("")), "html": F.coalesce("html", F.lit(""))})
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    long = rows.where(F.octet_length("html") >= LEAST_SHARED)
    largest = F.max(F.struct("page_id", "record"))["record"]
    kept = long.groupBy("digest").agg(largest.alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    other = long.select("record", "digest").join(kept, "digest").where("record <> kept")
    # Written first, so that Spark knows its size and moves the pages only if there are many copies.
    return rows.join(stored(other.select("record", F.col("kept").alias("refers_to")), "copies"), "record", "left")


def _record_id(record: Column, segment: Column | int) -> Column:
    return F.concat(F.lit("<urn:record:"), record.cast("string"), F.lit(":"), F.lit(segment).cast("string"), F.lit(">"))


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each page into its HTTP response, cut into segments."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    for batch in batches:
        for row in range(batch.num_rows):
            part = batch.slice(row, 1)
            body = b"" if part.column("refers_to")[0].is_valid else part.column("html").cast(pa.binary())[0].as_py()
            chunks = (body[i : i + CHUNK] for i in range(0, len(body), CHUNK))
            whole = head + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"
            if part.column("refers_to")[0].is_valid:
                whole = head
            cuts = range(0, len(whole), SEGMENT)
            yield pa.RecordBatch.from_pydict(
                {
                    "record": part.column("record").take(pa.array([0] * len(cuts))),
                    "page_id": part.column("page_id").take(pa.array([0] * len(cuts))),
                    "url": part.column("url").take(pa.array([0] * len(cuts))),
                    "digest": part.column("digest").take(pa.array([0] * len(cuts))),
                    "refers_to": part.column("refers_to").take(pa.array([0] * len(cuts))),
                    "segment": pa.array(range(1, len(cuts) + 1), pa.int32()),
                    "segments": pa.array([len(cuts)] * len(cuts), pa.int32()),
                    "total": pa.array([len(whole)] * len(cuts), pa.int64()),
                    "block": pa.array([whole[i : i + SEGMENT] for i in cuts], pa.binary()),
                }
            )


def write_archives(records: DataFrame, path: str) -> None:
    """Write planned records as WARC files of at most ARCHIVE_RECORDS records under ``path``."""
    fields = "record long, page_id long, url string, digest string, refers_to long, segment int, segments int, total long, block binary"
    parts = records.select("record", "page_id", "url", "html", "digest", "refers_to").mapInArrow(_chunked, fields)
    revisit, more, cut = F.col("refers_to").isNotNull(), F.col("segment") > 1, F.col("segments") > 1
    last = cut & (F.col("segment") == F.col("segments"))

    def line(name: str, value: Column, when: Column | None = None) -> Column:
        text = F.concat(F.lit(f"\r\n{name}: "), value)
        return text if when is None else F.when(when, text).otherwise("")

    kind = F.when(revisit, "revisit").when(more, "continuation").otherwise("response")
    # Line ends within a url would break the header.
    target = F.regexp_replace("url", r"[\r\n]", "")
    head = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", _record_id(F.col("record"), F.col("segment"))),
        line("Page-ID", F.col("page_id").cast("string"), ~more & F.col("page_id").isNotNull()),
        line("WARC-Date", F.lit(_DATE)),
        line("WARC-Target-URI", target),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")), ~more),
        line("WARC-Refers-To", _record_id(F.col("refers_to"), 1), revisit),
        line("WARC-Profile", F.lit(PROFILE), revisit),
        line("WARC-Segment-Number", F.col("segment").cast("string"), cut),
        line("WARC-Segment-Origin-ID", _record_id(F.col("record"), 1), more),
        line("WARC-Segment-Total-Length", F.col("total").cast("string"), last),
        line("Content-Type", F.lit("application/http;msgtype=response"), ~more),
        line("Content-Length", F.length("block").cast("string")),
        F.lit("\r\n\r\n"),
    )
    # The block may end within a character, so bytes are joined, not text; the writer takes them as they are.
    record = F.concat(head.cast("binary"), F.col("block")).cast("string")
    parts.select(record.alias("value")).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files: ``record_id``, ``page_id``, ``kind``, ``digest``, ``refers_to``, ``origin``, ``segment``, ``total``, ``block``.

    ``page_id`` is null in continuations and where the page had none, and
    ``segment`` in whole records.
    ``origin`` is the record's own id unless it continues another one, and
    ``total`` is null where the record does not state it.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = memoryview(content.as_buffer())
                at, out, size = 0, [], 0
                while at < len(data):
                    found = _HEAD.match(data, at)
                    if not found:
                        raise ValueError(f"{name} has no WARC record at byte {at}")
                    lines = bytes(found[1]).decode("utf-8", "replace").split("\r\n")
                    named = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                    length, own = int(named["content-length"]), named["warc-record-id"]
                    block = bytes(data[found.end() : found.end() + length])
                    at = found.end() + length + len(RECORD_END)
                    page, segment = named.get("page-id"), named.get("warc-segment-number")
                    digest, total = named.get("warc-payload-digest", ""), named.get("warc-segment-total-length")
                    out.append(
                        {
                            "record_id": own,
                            "page_id": page and int(page),
                            "kind": named["warc-type"],
                            "digest": digest.removeprefix("sha1:") or None,
                            "refers_to": named.get("warc-refers-to"),
                            "origin": named.get("warc-segment-origin-id", own),
                            "segment": segment and int(segment),
                            "total": total and int(total),
                            "block": block,
                        }
                    )
                    size += length
                    if size >= 1 << 22:
                        yield pa.RecordBatch.from_pylist(out, _RECORD)
                        out, size = [], 0
                if out:
                    yield pa.RecordBatch.from_pylist(out, _RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    schema = "record_id string, page_id long, kind string, digest string, refers_to string, origin string, segment int, total long, block binary"
    return files.mapInArrow(parse, schema)


_HEAD = re.compile(rb"WARC/1\.[01]\r\n(.*?)\r\n\r\n", re.DOTALL)
_RECORD = pa.schema(
    [
        ("record_id", pa.string()),
        ("page_id", pa.int64()),
        *((name, pa.string()) for name in ("kind", "digest", "refers_to", "origin")),
        ("segment", pa.int32()),
        ("total", pa.int64()),
        ("block", pa.binary()),
    ]
)


def decode_payload(response: bytes) -> bytes:
    """The body of an HTTP response, with chunked transfer framing taken off."""
    head, _, body = response.partition(b"\r\n\r\n")
    if not re.search(rb"\r\ntransfer-encoding:\s*chunked", head, re.IGNORECASE):
        return body
    parts, at = [], 0
    while body:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            break
        parts.append(body[end + 2 : end + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("the last chunk is cut off")
        at = end + 4 + size
    return b"".join(parts)


def reassemble(records: DataFrame) -> DataFrame:
    """Put segments together: ``record_id``, ``page_id``, ``kind``, ``digest``, ``refers_to`` and ``payload``, a row per page.

    Continuations are ordered by segment number. A record with a missing
    segment, without a stated total (the last segment has it), or of another
    length than the total raises an error. Whole records are not shuffled.
    ``payload`` is null for revisits.
    """
    cut = F.col("segment").isNotNull()
    pieces = records.where(cut).groupBy("origin").agg(
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total").alias("total"),
        *(F.max_by(c, -F.col("segment")).alias(c) for c in ("page_id", "kind", "digest", "refers_to")),
    )
    numbers = F.transform("parts", lambda p: p["segment"])
    joined = F.aggregate("parts", F.lit(b""), lambda whole, p: F.concat(whole, p["block"]))
    whole = pieces.withColumn("block", joined).withColumn(
        "block",
        F.when(
            (numbers == F.sequence(F.lit(1), F.size("parts")))
            & (F.length("block") == F.col("total")),
            F.col("block"),
        ).otherwise(F.raise_error(F.concat(F.lit("incomplete segments of "), F.col("origin")))),
    )
    columns = ["record_id", "page_id", "kind", "digest", "refers_to", "block"]
    every = records.where(~cut).select(columns).union(whole.withColumnRenamed("origin", "record_id").select(columns))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, blocks = batch.column(2).to_pylist(), batch.column(5)
            bodies = [None if k == "revisit" else decode_payload(b.as_py()) for k, b in zip(kinds, blocks)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(bodies, pa.binary())], [*columns[:5], "payload"]
            )

    return every.mapInArrow(decode, "record_id string, page_id long, kind string, digest string, refers_to string, payload binary")
