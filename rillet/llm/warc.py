"""Web archives: a deterministic sharded WARC writer and its reader.

Records are sorted by URL and page_id.  Shard borders are keys chosen by their
hash, so the same pages give the same files whatever the cluster did.  A task
writes each file under a temporary name and moves it into place when it is
complete; a repeated task writes the same bytes again.  The archive exists once
its manifest is written: readers open only the files named there.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.storage import open_folder

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "_manifest"
#: Keys looked at for each shard border.
KEYS_PER_SHARD = 8
FILE_BYTES = 256 << 20
SHARD_BYTES = 64 << 20
#: Shards grow beyond SHARD_BYTES where there would be more; their borders pass through the driver.
MOST_SHARDS = 10_000


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, name: str, block: bytes, fields: dict[str, object]) -> bytes:
    """One compressed record; fields without a value are left out."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", **fields,
            "WARC-Block-Digest": "sha1:" + _digest(block), "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _page_record(page_id: str | None, url: str | None, payload: bytes, first: tuple | None, date: str) -> bytes:
    """A response, or a revisit of the page (page_id, url) given as first."""
    digest = _digest(payload)
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    fields = {"WARC-Date": date, "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
              "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": "sha1:" + digest,
              "X-Page-ID": page_id}
    name = "response:{}:{}:" + digest
    if first is None:
        return _record("response", name.format(page_id, url), http + payload, fields)
    origin = uuid.uuid5(uuid.NAMESPACE_URL, name.format(*first))
    return _record("revisit", f"revisit:{page_id}:{url}:{digest}", http, fields | {
        "WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:uuid:{origin}>", "X-Refers-To-Page-ID": first[0]})


class _Shard:
    """The files of one shard, written one after the other."""

    def __init__(self, folder: str, shard: int, file_bytes: int, date: str):
        self.files, self.folder = open_folder(folder)
        self.shard, self.file_bytes, self.date = shard, file_bytes, date
        self.number, self.out, self.done = 0, None, []

    def write(self, record: bytes) -> None:
        if self.out is None:
            self.name = f"part-{self.shard:06d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.folder}/_temporary-{uuid.uuid4().hex}"
            self.out, self.size, self.records = self.files.open_output_stream(self.temporary, compression=None), 0, 0
            self._append(_record("warcinfo", self.name, b"format: WARC File Format 1.1\r\n", {
                "WARC-Date": self.date, "WARC-Filename": self.name, "Content-Type": "application/warc-fields"}))
        self._append(record)
        self.records += 1
        if self.size >= self.file_bytes:
            self.close()

    def _append(self, record: bytes) -> None:
        self.out.write(record)
        self.size += len(record)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.files.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append((self.name, self.records, self.size))
            self.number, self.out = self.number + 1, None


def _borders(pages: DataFrame, shard_bytes: int) -> list[tuple[str, int]]:
    """First keys of all shards but the first, about evenly apart."""
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    shards = min(-(-size // shard_bytes), MOST_SHARDS)
    if shards < 2:
        return []
    keys = pages.select(F.coalesce("url", F.lit("")).alias("url"), F.coalesce("page_id", F.lit(-1)).alias("page_id"))
    chosen = sorted(map(tuple, keys.orderBy(F.xxhash64("url", "page_id"), "url", "page_id")
                        .limit(shards * KEYS_PER_SHARD).collect()))
    return sorted({chosen[k * len(chosen) // shards] for k in range(1, shards)})


def write_archive(pages: DataFrame, folder: str, date: str, revisit_bytes: int = 0, file_bytes: int = FILE_BYTES,
                  shard_bytes: int = SHARD_BYTES) -> None:
    """Write a record per row of page_id, url, html into a new folder.

    Of rows with equal payloads of at least `revisit_bytes`, the one with the
    smallest page_id (then url) is stored, the others refer to it; a row without
    page_id comes last, and so does each further copy of a repeated row.  Smaller
    payloads are always stored.  The payload is html in UTF-8, empty for NULL.
    Files end after `file_bytes` compressed bytes.  `date` is the capture time
    written to all records, such as 2026-01-31T00:00:00Z.
    """
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    borders = pages.sparkSession.sparkContext.broadcast(_borders(pages, shard_bytes))

    @F.pandas_udf("int")
    def shard_of(urls: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(borders.value, key) for key in zip(urls, ids)], dtype="int32")

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "shard", shard_of(F.coalesce("url", F.lit("")), F.coalesce("page_id", F.lit(-1))))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= revisit_bytes, F.sha1("html")))
    # Pages travel once, to their shard.  Each shard is told apart from them which of
    # its digests have copies, and where the first one is.
    order = F.struct(F.col("page_id").isNull().alias("last"), F.col("page_id").alias("id"), F.col("url").alias("url"))
    there = rows.filter("digest IS NOT NULL").groupBy("digest", "shard").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = there.groupBy("digest").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.collect_list("shard").alias("shards"))
    told = copies.filter("n > 1").select(F.explode("shards").alias("shard"), "digest", F.col("first.id").cast("string").alias("page_id"),
                                         F.col("first.url").alias("url"), F.lit(None).cast("string").alias("html"))
    sharded = (rows.select("shard", "digest", "page_id", "url", "html", F.col("page_id").cast("string").alias("name"))
               .unionByName(told.withColumnRenamed("page_id", "name"), allowMissingColumns=True)
               .repartition("shard").sortWithinPartitions("shard", F.col("html").isNotNull(), "url", "page_id", "digest")
               .select("shard", "digest", "name", "url", "html"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, firsts, stored = None, {}, None
        for batch in batches:
            for shard, digest, name, url, html in batch.itertuples(index=False):
                if out is None or out.shard != shard:
                    if out:
                        out.close()
                        yield pd.DataFrame(out.done, columns=["file", "records", "bytes"])
                    out, firsts, stored = _Shard(folder, shard, file_bytes, date), {}, None
                if html is None:
                    firsts[digest] = (name, url)
                    continue
                payload, first = html.encode("utf-8", "surrogatepass"), firsts.get(digest)
                # Copies of a repeated row lie together: the first one is stored.
                if first == (name, url) and stored != (first, digest):
                    stored, first = (first, digest), None
                out.write(_page_record(name, url, payload, first, date))
        if out:
            out.close()
            yield pd.DataFrame(out.done, columns=["file", "records", "bytes"])

    sharded.mapInPandas(write, "file string, records bigint, bytes bigint").write.parquet(f"{folder}/{MANIFEST}")


def _read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a file."""
    while line := stream.readline():
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if "sha1:" + _digest(block) != fields["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        stream.read(4)
        yield fields, block


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages of an archive, checking every record's digest.

    Returns page_id, url, payload (NULL for revisits), payload_bytes,
    payload_digest, record_type and refers_to, the page_id that a revisit names.
    """
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import gzip

        files, path = open_folder(folder)
        for batch in batches:
            for name in batch["file"]:
                rows, held = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for fields, block in _read_records(stream):
                        if fields["WARC-Type"] == "warcinfo":
                            continue
                        head, _, payload = block.partition(b"\r\n\r\n")
                        stored = fields["WARC-Type"] == "response"
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if stored and digest != _digest(payload):
                            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
                        rows.append((fields.get("X-Page-ID"), fields.get("WARC-Target-URI"), payload if stored else None,
                                     int(head.rpartition(b"Content-Length: ")[2]), digest, fields["WARC-Type"],
                                     fields.get("X-Refers-To-Page-ID")))
                        held += len(block)
                        if held > 8 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    manifest = spark.read.schema("file string, records bigint, bytes bigint").parquet(f"{folder}/{MANIFEST}")
    pages = manifest.select("file").repartition(max(manifest.count(), 1)).mapInPandas(
        read, "page_id string, url string, payload binary, payload_bytes bigint, payload_digest string, "
              "record_type string, refers_to string")
    return pages.withColumns({c: F.col(c).cast("bigint") for c in ("page_id", "refers_to")})
