"""Write web pages to WARC archives in a fixed order, and read them back.

Pages are sorted by id and cut into shards of about equal bytes. The cuts depend
on the data alone, so a rerun gives the same archives. A task writes one shard:
each record is a gzip member of its own with freshly made headers and digests,
and a new file begins once the compressed size is reached. Files are written
under temporary names and renamed when whole. The manifest, committed last,
names the files that count; readers open no others.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import running_total, stored
from tablecraft.sources.sinks import new_warehouse
from tablecraft.sources.tables import table_path

#: Uncompressed bytes of the smallest shard worth a task, and the most shards.
SHARD_BYTES, MOST_SHARDS = 16 << 20, 20_000
FILE_BYTES = 1 << 30
MANIFEST = "file string, shard int, records long, bytes long"
RECORD = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:sha1:{digest}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP head, with the payload's length, but not the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if not revisit:
        block += payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_uri(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": "sha1:" + b32encode(hashlib.sha1(block).digest()).decode(),
        "WARC-Refers-To": record_uri(refers_to, digest) if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


class Shard:
    """Files of one shard, each written under a temporary name and renamed when whole."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes = shard, file_bytes
        self.done: list[tuple[str, int, int, int]] = []
        self.out, self.records, self.bytes = None, 0, 0

    def write(self, record: bytes, level: int) -> None:
        if self.out is None:
            self.temporary = f"{self.folder}/.writing-{uuid.uuid4().hex}"
            self.out = self.files.open_output_stream(self.temporary)
        packed = zlib.compress(record, level, wbits=31)
        self.out.write(packed)
        self.records += 1
        self.bytes += len(packed)
        if self.bytes >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"pages-{self.shard:05d}-{len(self.done):04d}.warc.gz"
            try:
                self.files.move(self.temporary, f"{self.folder}/{name}")
            except OSError:
                # another attempt of this task has already put the same file there
                if self.files.get_file_info(f"{self.folder}/{name}").type == fs.FileType.NotFound:
                    raise
            self.done.append((name, self.shard, self.records, self.bytes))
            self.out, self.records, self.bytes = None, 0, 0


def write_archives(
    pages: DataFrame, folder: str, least_revisit: int = 1000, date: str = "2023-01-01T00:00:00Z", level: int = 3
) -> DataFrame:
    """Write pages (page_id, url, html) to archives in ``folder`` and return their manifest.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest page_id is written whole and the others refer to it. A
    null html is an empty payload. Pages without an id are written whole. Rows
    that repeat both id and payload give one whole record and revisits of it.
    """
    spark = pages.sparkSession
    spark.createDataFrame([], "x int").write.parquet(f"{folder}/archives")  # makes the folder on any file system
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    facts = stored(pages.select("page_id", "digest", F.octet_length("payload").cast("long").alias("size")), "page-facts")

    long = facts.where((F.col("size") >= least_revisit) & F.col("page_id").isNotNull())
    kept = long.groupBy(F.col("digest").alias("same")).agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = long.join(kept, F.col("digest") == F.col("same")).select("page_id", "digest", "refers_to").distinct()

    total = facts.agg(F.sum("size")).first()[0] or 0
    shard_bytes = max(SHARD_BYTES, -(-total // MOST_SHARDS))
    before = running_total(facts, ["page_id", "digest"], F.col("size"))
    cuts = before.groupBy(F.floor(F.col("before") / shard_bytes).alias("shard")).agg(F.min("page_id").alias("first")).where("first is not null")
    cuts = np.array(sorted(r["first"] for r in cuts.collect())[1:], np.int64)  # at most one per shard

    @F.arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        ids = ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(cuts, ids, side="right").astype(np.int32))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, done, known, whole = None, [], {}, None
        for batch in batches:
            for shard, page_id, digest, is_page, refers_to, url, payload in zip(*(c for c in batch.columns)):
                shard, page_id, digest = shard.as_py(), page_id.as_py(), digest.as_py()
                if not is_page.as_py():
                    known = {(page_id, digest): refers_to.as_py()}
                    continue
                if out is None or out.shard != shard:
                    if out:
                        out.close()
                        done += out.done
                    out = Shard(f"{folder}/archives", shard, FILE_BYTES)
                target = known.get((page_id, digest))
                revisit = target is not None and (target != page_id or whole == (page_id, digest))
                if not revisit:
                    whole = (page_id, digest)
                out.write(make_record(page_id, url.as_py(), payload.as_py(), digest, target, revisit, date), level)
        if out:
            out.close()
            done += out.done
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[i] for f in done], t) for i, t in enumerate((pa.string(), pa.int32(), pa.int64(), pa.int64()))],
            names=["file", "shard", "records", "bytes"],
        )

    # A page's decision goes through the same shuffle and arrives just before it.
    rows = pages.select("page_id", "digest", F.lit(True).alias("is_page"), F.lit(None).cast("long").alias("refers_to"), "url", "payload")
    told = revisits.select("page_id", "digest", F.lit(False), "refers_to", F.lit(None).cast("string"), F.lit(None).cast("binary"))
    order = ["shard", "page_id", "digest", "is_page", "url"]
    manifest = (
        rows.union(told).withColumn("shard", shard_of("page_id"))
        .repartitionById(len(cuts) + 1, F.col("shard"))
        .sortWithinPartitions(*order)
        .select("shard", "page_id", "digest", "is_page", "refers_to", "url", "payload")
        .mapInArrow(write, MANIFEST)
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = {}
        while (line := stream.readline().decode("utf-8").rstrip("\r\n")):
            name, _, value = line.partition(": ")
            head[name] = value
        yield head, stream.read(int(head["Content-Length"]))
        stream.read(4)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in a folder's manifest, with digests checked against the payload read.

    Revisits have no payload of their own; their length and digest are those of
    the full payload. ``with_payload=False`` leaves payloads out of the result.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64())
        names = [field.split()[0] for field in RECORD.split(", ")]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=names)
        for name in (f.as_py() for batch in batches for f in batch.column(0)):
            files, path = fs.FileSystem.from_uri(f"{folder}/archives")
            rows, held = [], 0
            with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for head, block in read_records(stream):
                    revisit = head["WARC-Type"] == "revisit"
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {name}: {head['WARC-Record-ID']}")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    page, target = (head[k].split(":")[2] if k in head else "" for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    rows.append((
                        int(page) if page else None, head.get("WARC-Target-URI"), head["WARC-Type"],
                        payload if with_payload and not revisit else None, size, digest, int(target) if target else None,
                    ))
                    held += len(payload) * with_payload
                    if len(rows) == 10_000 or held > 1 << 26:
                        yield pack(rows)
                        rows, held = [], 0
            yield pack(rows)

    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(read, RECORD)


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then read each record's size, digest and type back from the archives."""
    folder = new_warehouse(spark, "warc")
    write_archives(spark.read.parquet(table_path(root, "pages")), folder)
    return read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
