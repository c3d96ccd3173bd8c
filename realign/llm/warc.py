"""Web archives (WARC) written and read as tables of payload chunks.

Payloads over ``CHUNK`` characters are written as the standard's segments: a
first record, then continuation records that name it.  Reading yields one row
for each record identifier and chunk number, with the digest and length of
the payload up to there, so neither side holds an oversized payload twice and
the reader never holds a whole one.

Spark's text writer and reader move the bytes: a record ends in two line
ends, which is the writer's separator, and every archive is one compressed
file, which Spark gives to a single task line by line and in order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realign.llm.frames import read_table, work_folder

CHUNK = 1 << 20
EOL = "\r\n"
HTTP = f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL}{EOL}"
CHUNKS = ("record_id string, chunk int, type string, refers_to string, stated_digest string, bytes_so_far long, "
          "digest_so_far string, last boolean, data binary")


def base32(sha1_hex: Column) -> Column:
    """Upper-case base 32 of a SHA-1 in hex: 40 bits are ten hex digits or eight base-32 digits."""
    parts = [F.lpad(F.conv(F.substring(sha1_hex, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, time: str = "2024-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``(page_id, url, html)`` to gzipped archives in the new folder ``path``.

    Of the rows with equal payloads of ``least_bytes`` or more, the one with
    the smallest id is written in full and the others as revisits of it.  A
    null payload counts as empty, a null address is left out, and line ends
    in addresses are percent-encoded.  Rows without an id are written in full.
    """
    body = F.coalesce("html", F.lit(""))
    digest = F.sha1(body.cast("binary"))
    keys = pages.select("page_id", digest.alias("digest"), F.octet_length(body).alias("size"))
    first = keys.filter(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    again = (keys.select("page_id", "digest").distinct().join(first, "digest")
             .filter("page_id > first_id"))
    rows = pages.select("page_id", "url", body.alias("body"), digest.alias("digest")).join(
        again.hint("shuffle_hash"), ["page_id", "digest"], "left")

    long = F.length("body") > CHUNK
    parts = F.when(F.col("first_id").isNotNull(), F.array(F.lit(""))).when(
        long, F.regexp_extract_all("body", F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))).otherwise(F.array("body"))
    rows = rows.select("*", F.posexplode(parts).alias("chunk", "part"), F.size(parts).alias("chunks"))

    def line(name: str, value: Column) -> Column:
        """A header line, or nothing if the value is null."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(EOL)), F.lit(""))

    def urn(*of: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), *of, F.lit(">"))

    own = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    start, revisit = F.col("chunk") == 0, F.col("first_id").isNotNull()
    block = F.concat(F.when(start, HTTP).otherwise(""), F.col("part"))
    number = F.when(F.col("chunks") > 1, (F.col("chunk") + 1).cast("string"))
    ends = F.col("chunk") + 1 == F.col("chunks")
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(f"WARC/1.1{EOL}"),
        line("WARC-Type", F.when(revisit, "revisit").when(start, "response").otherwise("continuation")),
        line("WARC-Record-ID", F.when(start, urn(own)).otherwise(urn(own, F.lit(":"), F.col("chunk").cast("string")))),
        line("WARC-Date", F.lit(time)), line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.when(start, F.concat(F.lit("sha1:"), base32(F.col("digest"))))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Refers-To", F.when(revisit, urn(F.col("first_id").cast("string")))),
        line("WARC-Segment-Number", number), line("WARC-Segment-Origin-ID", F.when(~start, urn(own))),
        line("WARC-Segment-Total-Length", F.when(ends & ~start, (F.octet_length("body") + len(HTTP)).cast("string"))),
        line("Content-Type", F.when(start, "application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(EOL), block)
    rows.select(record.alias("value")).write.option("lineSep", EOL * 2).text(path, compression="gzip")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """The headers and blocks of the records in a stream of lines."""
    headers: dict[bytes, bytes] | None = None
    block, left = [], -1
    for b in batches:
        for line in b.column(0):
            data = line.as_py() + b"\n"
            if left < 0:
                if data.startswith(b"WARC/") and headers is None:
                    headers = {}
                elif headers is not None and data == b"\r\n":
                    left = int(headers[b"content-length"])
                elif headers is not None:
                    name, _, value = data.partition(b":")
                    headers[name.lower()] = value.strip()
                continue
            block.append(data[:left])
            left -= len(data)
            if left < 0:  # the line end behind the block is read too
                yield headers, b"".join(block)
                headers, block, left = None, [], -1


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunks of every response and revisit in a folder of archives, in the columns of ``CHUNKS``.

    ``chunk`` counts from 0; ``digest_so_far`` and ``bytes_so_far`` cover the
    payload up to and including the chunk, the whole of it where ``last``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in CHUNKS.split(", ")]
        kinds = [pa.string(), pa.int32(), *[pa.string()] * 3, pa.int64(), pa.string(), pa.bool_(), pa.binary()]
        schema = pa.schema(list(zip(names, kinds)))
        held, size, first, sha, total = [], 0, {}, hashlib.sha1(), 0

        def name_of(urn: bytes | None) -> str | None:
            return urn.decode().removeprefix("<urn:page:").removesuffix(">") if urn else None

        for headers, block in _records(batches):
            number = int(headers.get(b"warc-segment-number", b"1"))
            if number == 1:
                first, sha, total = headers, hashlib.sha1(), 0
                block = block.partition(b"\r\n\r\n")[2]
            sha.update(block)
            total += len(block)
            last = b"warc-segment-number" not in headers or b"warc-segment-total-length" in headers
            held.append((name_of(first[b"warc-record-id"]), number - 1, first[b"warc-type"].decode(),
                         name_of(first.get(b"warc-refers-to")), first[b"warc-payload-digest"].decode()[5:], total,
                         base64.b32encode(sha.digest()).decode(), last, block))
            size += len(block) + 200
            if size > 8 * CHUNK:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], schema=schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], schema=schema)

    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(run, CHUNKS)


def archived_payloads(archives: DataFrame) -> DataFrame:
    """Per record, the size and digest of its payload, those of revisits taken from the response they name."""
    whole = archives.filter("last").select("record_id", "type", "refers_to", "stated_digest", "bytes_so_far", "digest_so_far")
    full = whole.filter("type = 'response'").groupBy(
        F.col("record_id").alias("refers_to"), F.col("digest_so_far").alias("stated_digest")).agg(
        F.max("bytes_so_far").alias("full_bytes"))
    revisit = F.col("type") == "revisit"
    return whole.join(full, ["refers_to", "stated_digest"], "left").select(
        F.expr("try_cast(record_id as long)").alias("page_id"),
        F.when(revisit, F.col("full_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table in the shared folder, read it back and describe every record."""
    path = work_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return archived_payloads(read_archives(spark, path))
