"""Write payloads as WARC archives and read them back, without holding a large payload in memory.

Payloads travel as a table of chunks (record id, chunk number, bytes). A payload of one chunk is one
record; a longer one becomes a record and its continuation records, as the format's segments allow.
Reading checks one-chunk payloads where they are found, and streams the chunks of longer ones in
order through a running digest.

Payloads of at least ``LEAST_SHARED`` bytes that occur again are stored once: the record with the smallest
id is the response, the others are revisits that refer to it. Rows that repeat that smallest id are
responses too. A null payload counts as empty, a null id is no candidate for the smallest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.keys import format_key, utc_wall_clock
from cellflow.llm.spread import attached
from cellflow.llm.words import named
from cellflow.sources.catalog import new_work_dir, read_table

CHUNK_BYTES = 32 << 10
LEAST_SHARED = 100
_VERSION = "WARC/1.1"


def record_chunks(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table: record_id, chunk_no, chunk, and what the record's headers need.

    A payload is also cut inside every ``WARC/1.1`` it holds, so no chunk can look like the start of a record,
    whatever stands around it, and a reader may cut an archive at record starts. Revisits have one empty chunk.
    """
    text = F.coalesce(named(payload_col).cast("string"), F.lit(""))
    payload = text.cast("binary")
    rows = pages.select(
        named(id_col).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(named(url_col), F.lit("")), r"\s", "%20").alias("url"),
        text.alias("text"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn("shared", F.when(F.col("payload_bytes") >= LEAST_SHARED, F.col("digest")))
    first = rows.where("shared is not null").groupBy("shared").agg(F.min("id").alias("first_id"))
    is_revisit = F.coalesce(F.col("id") != F.col("first_id"), F.col("first_id").isNotNull())
    parts = F.transform(F.split("text", f"(?<={_VERSION[:5]})(?={_VERSION[5:]})"), lambda part: part.cast("binary"))
    cut = F.flatten(
        F.transform(
            parts,
            lambda part: F.transform(
                F.sequence(F.lit(0), F.greatest(F.octet_length(part) - 1, F.lit(0)), F.lit(chunk_bytes)),
                lambda at: F.substring(part, at + 1, F.lit(chunk_bytes)),
            ),
        )
    )
    return (
        attached(rows, first, "shared", "id")
        .withColumn("refers_to", F.when(is_revisit, F.col("first_id")))
        .withColumn("record_id", F.expr("uuid()"))
        .withColumn("chunks", F.when(F.col("refers_to").isNull(), cut).otherwise(F.array(F.lit(b""))))
        .select("record_id", "id", "url", "payload_bytes", "digest", "refers_to", F.size("chunks").alias("n_chunks"), F.posexplode("chunks").alias("chunk_no", "chunk"))
    )


def write_archives(chunks: DataFrame, path: str) -> None:
    """Write the chunk table as compressed WARC files, one record for each chunk."""
    first, many = F.col("chunk_no") == 0, F.col("n_chunks") > 1
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")

    def header(name: str, value, when=None):
        line = F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        return F.coalesce(line if when is None else F.when(when, line), F.lit(""))

    record = F.concat(
        F.lit(f"{_VERSION}\r\n"),
        header("WARC-Type", kind),
        header("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.when(first, F.col("record_id")).otherwise(F.expr("uuid()")), F.lit(">"))),
        header("WARC-Date", F.concat(F.translate(format_key(utc_wall_clock(F.current_timestamp())), " ", "T"), F.lit("Z"))),
        header("WARC-Target-URI", F.col("url"), first & (F.col("url") != "")),
        header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), F.col("refers_to").isNotNull()),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")), first),
        header("WARC-Segment-Number", F.col("chunk_no") + 1, many),
        header("WARC-Segment-Origin-ID", F.concat(F.lit("<urn:uuid:"), F.col("record_id"), F.lit(">")), ~first),
        header("WARC-Segment-Total-Length", F.col("payload_bytes"), many & (F.col("chunk_no") == F.col("n_chunks") - 1)),
        header("Page-ID", F.col("id"), first),
        header("Payload-Length", F.col("payload_bytes"), first),
        header("Refers-To-Page-ID", F.col("refers_to"), first),
        header("Content-Type", F.lit("text/html")),
        header("Content-Length", F.octet_length("chunk")),
        F.lit("\r\n"),
        F.col("chunk").cast("string"),
        F.lit("\r\n"),
    )
    chunks.select(record.alias("value")).write.options(lineSep="\r\n", compression="gzip").text(path)


def _running_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and length of each payload up to and with each chunk; chunks come in order."""
    record, digest, size = None, hashlib.sha256(), 0
    for batch in batches:
        out = []
        for name, chunk in zip(batch.column("record_id").to_pylist(), batch.column("chunk")):
            if name != record:
                record, digest, size = name, hashlib.sha256(), 0
            digest.update(chunk.as_buffer())
            size += len(chunk.as_buffer())
            out.append((size, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("record_id"), batch.column("chunk_no"), pa.array([s for s, _ in out], pa.int64()), pa.array([d for _, d in out], pa.string())],
            ["record_id", "chunk_no", "bytes_so_far", "digest_so_far"],
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Per payload: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Length and digest of a response are those of the bytes found, those of a revisit are the stated ones.
    """
    head = F.substring_index("value", "\r\n\r\n", 1)

    def field(name: str):
        return F.nullif(F.regexp_extract("head", rf"(?m)^{name}: (?:<urn:uuid:|sha256:)?([^\r\n>]*)", 1), F.lit(""))

    records = (
        spark.read.option("lineSep", f"\r\n{_VERSION}\r\n")
        .text(path)
        .withColumn("head", head)
        .select(
            field("WARC-Type").alias("kind"),
            F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record_id"),
            field("WARC-Segment-Number").cast("int").alias("chunk_no"),
            field("WARC-Segment-Total-Length").cast("long").alias("total"),
            field("Page-ID").cast("long").alias("page_id"),
            field("Payload-Length").cast("long").alias("stated_bytes"),
            field("WARC-Payload-Digest").alias("stated_digest"),
            field("Refers-To-Page-ID").cast("long").alias("refers_to"),
            F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5, field("Content-Length").cast("int")).alias("chunk"),
        )
    )
    revisit = F.col("kind") == "revisit"
    whole = records.where("chunk_no is null").select(
        "page_id",
        F.when(revisit, F.col("stated_bytes")).otherwise(F.octet_length("chunk").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.sha2("chunk", 256)).alias("payload_digest"),
        F.col("kind").alias("record_type"),
        "refers_to",
    )
    pieces = records.where("chunk_no is not null")
    digests = (
        pieces.select("record_id", "chunk_no", "chunk")
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_no")
        .mapInArrow(_running_digests, "record_id string, chunk_no int, bytes_so_far long, digest_so_far string")
    )
    last = pieces.where("total is not null").select("record_id", "chunk_no", "total").join(digests, ["record_id", "chunk_no"])
    long_ones = pieces.where("chunk_no = 1").select("record_id", "page_id", "kind").join(last, "record_id")
    return whole.union(long_ones.select("page_id", "bytes_so_far", "digest_so_far", "kind", F.lit(None).cast("long")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives in a new folder of the shared folder, and report what they hold."""
    path = new_work_dir(spark, "warc")
    write_archives(record_chunks(read_table(spark, tables_dir, "pages")), path)
    return read_archives(spark, path)
