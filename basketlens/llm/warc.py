"""De-duplicated WARC archives of web pages.

Only headers (payload digest, length, page id) are shuffled to find, for each
payload, the page that keeps it.  The others become revisit records that
refer to it.  Archives are written by Spark's own file writer, so a lost
executor never leaves half an archive, and are read back record by record.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import located, materialize, stored
from basketlens.operators.prepare import checked_broadcast

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def resolve_revisits(pages: DataFrame, min_bytes: int = 1000, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The pages that repeat another page's payload: ``at``, ``refers_to`` and ``refers_url``.

    Of equal payloads of at least ``min_bytes``, the page with the largest id
    (then stored position) keeps the payload; smaller payloads never repeat.
    """
    payload = F.coalesce(f"row.`{html_col}`", F.lit(""))
    headers = located(pages).select(
        "at",
        F.col(f"row.`{id_col}`").alias("id"),
        F.col("row.url").alias("url"),
        F.when(F.octet_length(payload) >= min_bytes, F.sha2(payload, 256)).alias("digest"),
    )
    headers = materialize(headers.where("digest is not null"), "page-headers")
    originals = (
        headers.groupBy("digest")
        .agg(F.max(F.struct("id", "at", "url")).alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    originals = checked_broadcast(materialize(originals, "original-responses"))
    return headers.join(originals, "digest").where("at <> original.at").select(
        "at", F.col("original.id").alias("refers_to"), F.col("original.url").alias("refers_url")
    )


def write_archives(
    pages: DataFrame, path: str, min_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id", html_col: str = "html",
) -> None:
    """Write one record per page as gzipped WARC files below ``path``.

    NULL pages have an empty payload; a NULL URL leaves its header out.
    ``date`` is the capture time put in every record.
    """
    pages = stored(pages)
    revisits = checked_broadcast(materialize(resolve_revisits(pages, min_bytes, id_col, html_col), "revisits"))
    payload = F.coalesce(f"row.`{html_col}`", F.lit(""))
    rows = located(pages).join(revisits.withColumn("revisit", F.lit(True)), "at", "left").select(
        F.col(f"row.`{id_col}`").alias("id"), F.col("row.url").alias("url"), "revisit", "refers_to", "refers_url",
        payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha1(payload.cast("binary")).alias("digest"),
    )
    rows.select(_record(date)).write.option("lineSep", CRLF + CRLF).option("compression", "gzip").text(path)


def _record(date: str) -> Column:
    """One record up to, and without, the two line ends that close it."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("bytes").cast("string"), F.lit(CRLF + CRLF),
    )
    revisit = F.col("revisit").isNotNull()
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    headers = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _page_urn("id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), _one_line("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, f"WARC-Profile: {REVISIT_PROFILE}"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _page_urn("refers_to"))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To-Target-URI: "), _one_line("refers_url"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    )
    return F.concat(headers, F.lit(CRLF + CRLF), http, F.when(revisit, "").otherwise(F.col("payload"))).alias("value")


def _page_urn(column: str) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))


def _one_line(column: str) -> Column:
    return F.replace(F.replace(F.col(column), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzipped archives below ``path``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload:
    measured for responses, taken from the headers for revisits.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in _records(content.as_buffer()):
                    rows.append(record)
                    if len(rows) == 5000:
                        yield _batch(rows, names)
                        rows = []
                yield _batch(rows, names)

    return files.mapInArrow(parse, RECORDS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def _records(content) -> Iterator[tuple]:
    """Parse records as they are unpacked, holding one record at a time."""
    unpack, packed, at, data = zlib.decompressobj(31), memoryview(content), 0, bytearray()

    def fill(until) -> bool:
        nonlocal at
        while not until():
            if at >= len(packed):
                return False
            data.extend(unpack.decompress(packed[at : at + 262_144]))
            at += 262_144
        return True

    while fill(lambda: b"\r\n\r\n" in data):
        head = data.index(b"\r\n\r\n") + 4
        fields = _fields(data[:head])
        end = head + int(fields["content-length"])
        if not fill(lambda: len(data) >= end + 4):
            raise ValueError("an archive ends within a record")
        http = data.index(b"\r\n\r\n", head) + 4
        size, digest = end - http, fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "revisit":
            size = int(_fields(data[head:http])["content-length"])
        else:
            digest = hashlib.sha1(memoryview(data)[http:end]).hexdigest()
        yield (
            _page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), size, digest, fields["warc-type"],
            _page_id(fields.get("warc-refers-to", "")),
        )
        del data[: end + 4]


def _fields(head: bytes) -> dict[str, str]:
    lines = bytes(head).decode().split(CRLF)[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def _page_id(urn: str) -> int | None:
    found = re.search(r"x-page:(-?\d+)>", urn)
    return int(found[1]) if found else None
