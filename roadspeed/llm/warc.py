"""Writing web pages as sharded WARC archives, and reading them back.

Pages are cut into shards by ranges of their id, so that each shard holds about the
same number of bytes and the same pages always land in the same place. One task
writes one shard, sorted by id, and starts a new file when the compressed size
reaches a limit. Files are written under temporary names that no other attempt uses;
the manifest names those of the attempt that counted, and only they are renamed.
Pages with equal payloads are stored once; the others become revisit records.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator
from uuid import uuid4

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir

MANIFEST_SCHEMA = "name string, written string, records long, bytes long, first_id long, last_id long"
RECORD_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
                 "url string, payload binary")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URN = "urn:page:"
_SLICES = 4096


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and plain path of a shared folder (local paths, file, hdfs, s3, gs, abfs)."""
    return pafs.FileSystem.from_uri(uri)


def base32_digest(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, digest: str,
                 date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers and leaves the payload out."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    target = "".join((url or "").split()) or f"{_URN}{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{_URN}{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
             f"WARC-Block-Digest: sha1:{base32_digest(block)}", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_URN}{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if f"sha1:{base32_digest(block)}" != headers["warc-block-digest"]:
            raise ValueError(f"damaged record {headers['warc-record-id']}")
        yield headers, block


def _shards(rows: DataFrame, shard_bytes: int) -> tuple[Column, int]:
    """The shard of a row, from ranges of ``page_id`` with about ``shard_bytes`` each, and the number of shards.

    The ids' range is cut into a fixed number of slices; only the slices' sizes
    reach the driver.
    """
    low, high = rows.agg(F.min("page_id"), F.max("page_id")).first()
    if low is None:
        return F.lit(0), 1
    width = (high - low) // _SLICES + 1
    place = F.floor((F.col("page_id") - low) / width).cast("int")
    sizes = dict(rows.groupBy(place.alias("slice")).agg(F.sum(F.octet_length("payload") + 500)).collect())
    shard, held, shard_of = 0, 0, []
    for i in range(max(sizes) + 1):
        size = sizes.get(i, 0)
        if held and held + size > shard_bytes:
            shard, held = shard + 1, 0
        held += size
        shard_of.append(shard)
    return F.get(F.lit(shard_of), place), shard + 1


def write_archives(pages: DataFrame, root: str, file_bytes: int = 1 << 30, shard_bytes: int = 32 << 20,
                   least_payload: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files under ``root``.

    Of pages with equal payloads of at least ``least_payload`` bytes, the one with
    the largest id is stored and the others refer to it. Null html is an empty
    payload; a null url becomes a urn of the id. Returns the manifest, also kept as
    a table under ``root``: one row for each file. No pages give an empty manifest.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    digests = rows.where(F.octet_length("payload") >= least_payload).select("page_id", F.sha1("payload").alias("_digest"))
    originals = digests.groupBy("_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("_pages"))
    revisits = digests.join(originals.where("_pages > 1"), "_digest").where(F.col("page_id") != F.col("refers_to"))
    place, shards = _shards(rows, shard_bytes)
    # A revisit's reference is a row of its own just before its page, so that payloads move only once.
    sent = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        revisits.select("page_id", "refers_to"), allowMissingColumns=True).withColumn("shard", place)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = file_system(root)
        manifest, out, files, current, original = [], None, {}, None, None

        def close() -> None:
            if out is not None:
                out.close()

        for frame in frames:
            for page_id, url, payload, refers_to, shard in frame.itertuples(index=False):
                if payload is None:
                    original = int(refers_to)
                    continue
                if current is None or current["shard"] != shard or current["bytes"] >= file_bytes:
                    close()
                    files[shard] = files.get(shard, -1) + 1
                    name = f"pages-{shard:06d}-{files[shard]:04d}.warc.gz"
                    current = {"shard": shard, "name": name, "written": f".{name}.{uuid4().hex}", "records": 0,
                               "bytes": 0, "first_id": page_id}
                    manifest.append(current)
                    out = system.open_output_stream(f"{folder}/{current['written']}", compression=None)
                member = gzip.compress(record_bytes(page_id, url, payload, original, base32_digest(payload), date), 6, mtime=0)
                original = None
                out.write(member)
                current["records"] += 1
                current["bytes"] += len(member)
                current["last_id"] = page_id
        close()
        yield pd.DataFrame(manifest, columns=["name", "written", "records", "bytes", "first_id", "last_id"])

    def commit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = file_system(root)
        for frame in frames:
            for name, written in zip(frame["name"], frame["written"], strict=True):
                if system.get_file_info(f"{folder}/{written}").type == pafs.FileType.File:
                    system.move(f"{folder}/{written}", f"{folder}/{name}")
                elif system.get_file_info(f"{folder}/{name}").type != pafs.FileType.File:
                    raise FileNotFoundError(f"{folder}/{written}")
            yield frame

    system, folder = file_system(root)
    system.create_dir(folder, recursive=True)
    (sent.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "page_id", F.asc_nulls_last("refers_to"))
     .select("page_id", "url", "payload", "refers_to", "shard")
     .mapInPandas(write, MANIFEST_SCHEMA).write.parquet(f"{root}/_written"))
    written = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/_written")
    written.mapInPandas(commit, MANIFEST_SCHEMA).write.parquet(f"{root}/_manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/_manifest")


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """All records of the archives that the manifest under ``root`` names.

    Digests are checked. Files are read as streams, one task for each file.
    ``payload`` is null for revisits; their size and digest are the original's.
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/_manifest")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = file_system(root)
        for frame in frames:
            for name in frame["name"]:
                found, held = [], 0
                with system.open_input_stream(f"{folder}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for headers, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        revisit = headers["warc-type"] == "revisit"
                        digest = headers["warc-payload-digest"].removeprefix("sha1:")
                        if not revisit and base32_digest(payload) != digest:
                            raise ValueError(f"damaged payload of {headers['warc-record-id']}")
                        found.append((
                            int(headers["warc-record-id"].strip("<>").removeprefix(_URN)),
                            int(http.rpartition(b"Content-Length: ")[2]), digest, headers["warc-type"],
                            int(headers["warc-refers-to"].strip("<>").removeprefix(_URN)) if revisit else None,
                            headers["warc-target-uri"], None if revisit else payload))
                        held += len(block)
                        if held > 16 << 20:
                            yield _frame(found)
                            found, held = [], 0
                yield _frame(found)

    def _frame(found: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(found, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])
        return frame.astype({"refers_to": "Int64"})

    files = max(1, manifest.count())
    return manifest.select("name").repartition(files, "name").mapInPandas(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and return what they hold."""
    root = new_work_dir(pages.sparkSession, "web-archives")
    write_archives(pages, root)
    return read_archives(pages.sparkSession, root)
