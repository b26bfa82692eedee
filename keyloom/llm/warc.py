"""Write crawled pages as dictionary-compressed WARC archives and read them back.

Every record is a Zstandard frame of its own, compressed with a dictionary built
from the pages themselves, so single records stay readable at random. A leading
skippable frame holds the dictionary, which makes each archive self-contained.
Equal payloads are stored once: the others become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.session import read_table, run_dir, ship_package, write_once

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 100_000
SAMPLE_ROWS = 2_000
SAMPLE_CHARS = 16_384
ARCHIVE_BYTES = 32 << 20
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from at most ``SAMPLE_ROWS`` pages, chosen by a hash of their
    ids, of which only the first ``SAMPLE_CHARS`` characters are used."""
    rows = pages.where("html != ''")
    # Ids are ranked without their pages, of which every task would send the driver its first ones.
    chosen = rows.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_ROWS).distinct()
    sample = rows.join(chosen, "page_id", "left_semi").select(F.substring("html", 1, SAMPLE_CHARS).alias("html")).limit(SAMPLE_ROWS)
    texts = [r["html"].encode() for r in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # too few pages to train on: use their text itself
        return b"".join(texts)[:DICTIONARY_BYTES]


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC 1.1 record; a revisit carries no payload but names its length."""
    name = lambda i: f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'page:{i}')}>"
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", name(page_id)),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", "".join((url or "").splitlines())),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("X-Page-ID", "" if page_id is None else page_id),
        *([("WARC-Profile", _REVISIT), ("WARC-Refers-To", name(refers_to)), ("X-Refers-To-Page-ID", refers_to)] if revisit else []),
    ]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if revisit else payload)
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """``(WARC fields, HTTP fields, payload)`` of every record in an archive."""
    magic, size = struct.unpack_from("<II", data)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
    rest = memoryview(data)[8 + size :]
    fields = lambda head: dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    while len(rest):
        frame = reader.decompressobj()
        text = frame.decompress(rest)
        rest = rest[len(rest) - len(frame.unused_data) :]
        head, _, block = text.partition(b"\r\n\r\n")
        http, _, payload = block[:-4].partition(b"\r\n\r\n")
        yield fields(head), fields(http), payload


def plan_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``: of pages with equal payloads of at
    least ``least_bytes``, the one with the largest id keeps its payload and the
    others refer to it."""
    raw = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    marked = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.sha1(raw).alias("sha1"), F.length(raw).alias("size"))
    # Only digests that repeat, and stored, so that the join can split a very common one.
    shared = write_once(
        marked.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull()).groupBy("sha1")
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").select("sha1", "keeper"),
        "shared-payloads",
    )
    return marked.join(shared, "sha1", "left").withColumn("refers_to", F.expr("CASE WHEN page_id < keeper THEN keeper END")).drop("keeper")


def archive_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` as a URI that pyarrow opens on any executor. A path without a scheme
    lies on the cluster's default file system, as it does for Spark's own readers."""
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", folder):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        folder = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toString()
    return re.sub(r"^s3[an]:", "s3:", folder)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``.warc.zst`` files of
    about ``ARCHIVE_BYTES`` into ``folder``, a path or URI every executor reaches.
    Object stores take their credentials from the executors' environment.
    Returns ``(archive, records)``, the finished files: a task that ran twice leaves
    files that are not listed. NULL html is an empty payload. A page without an id
    is always a response."""
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(build_dictionary(pages))
    uri = archive_uri(pages.sparkSession, folder)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(uri)
        store.create_dir(root, recursive=True)
        words = shared.value
        level = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(words))
        head = struct.pack("<II", DICTIONARY_FRAME, len(words)) + words
        held, size, count = [head], len(head), 0

        def close() -> pa.RecordBatch:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(b"".join(held))
            return pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([count], pa.int64())})

        for batch in batches:
            columns = (batch.column(c) for c in ("page_id", "url", "html", "sha1", "refers_to"))
            for page_id, url, html, sha1, refers_to in zip(*columns):
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                target = refers_to.as_py()
                frame = level.compress(record(page_id.as_py(), url.as_py(), html.as_py().encode(), digest, target, target is not None))
                held.append(frame)
                size, count = size + len(frame), count + 1
                if size >= ARCHIVE_BYTES:
                    yield close()
                    held, size, count = [head], len(head), 0
        if count:
            yield close()

    return write_once(plan_records(pages, least_bytes).mapInArrow(write, "archive string, records long"), "archives")


def read_archives(spark: SparkSession, folder: str, archives: DataFrame) -> DataFrame:
    """Every record of the listed archives: ``(page_id, url, payload, payload_bytes,
    payload_digest, record_type, refers_to)``. A revisit's payload is NULL, its
    length and digest are those of the full payload."""
    ship_package(spark)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda text: int(text) if text else None
        for batch in batches:
            for data in batch.column("content"):
                rows = []
                for warc, http, payload in read_archive(data.as_py()):
                    kind, digest = warc["WARC-Type"], warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"record {warc['WARC-Record-ID']} doesn't match its digest")
                    rows.append((
                        number(warc["X-Page-ID"]), warc["WARC-Target-URI"], payload if kind == "response" else None,
                        int(http["Content-Length"]), digest, kind, number(warc.get("X-Refers-To-Page-ID")),
                    ))
                    if len(rows) == 1000:
                        yield _records(rows)
                        rows = []
                if rows:
                    yield _records(rows)

    if archives.isEmpty():
        return spark.createDataFrame([], _RECORD)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    listed = files.withColumn("archive", F.element_at(F.split("path", "/"), -1)).join(archives, "archive", "left_semi")
    return listed.select("content").mapInArrow(read, _RECORD)


_RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [c.split()[0] for c in _RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every row of ``pages``, read the archives back and list their records."""
    folder = run_dir(spark, "warc")
    archives = write_archives(read_table(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
