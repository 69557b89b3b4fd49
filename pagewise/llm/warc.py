"""A WARC archive of web pages, written by many tasks and read back.

Records are range-sorted by page id; each task rolls to a new file once the
compressed size passes a limit.  A file is written under a temporary name that
its attempt owns and then moved to its final name, so a task that runs again
replaces its own files with equal ones.  The manifest, a table that Spark
commits as a whole, names the files that count.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.saved import saved
from pagewise.session import run_dir
from pagewise.sources.storage import open_store

#: Payloads below this many bytes are always written in full.
LEAST_SHARED = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _head(first: str, fields: list[tuple[str, object]]) -> bytes:
    """A header block without the fields that are null; control characters are percent-encoded."""
    clean = lambda v: "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in str(v))
    return "\r\n".join([first, *[f"{k}: {clean(v)}" for k, v in fields if v is not None], "", ""]).encode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record as its own gzip member, with equal bytes for equal arguments."""
    digest = hashlib.sha256(payload).hexdigest()
    block = _head("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    if not revisit:
        block += payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(page_id, digest)),
        ("WARC-Date", date),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("WARC-Refers-To", _record_id(refers_to, digest) if revisit else None),
        ("Page-ID", page_id),
        ("Refers-To-Page-ID", refers_to if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    return gzip.compress(_head("WARC/1.1", fields) + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def _read_head(stream) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().strip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def read_records(stream) -> Iterator[tuple]:
    """The ``RECORDS`` of an open archive; a payload or block that its digest denies raises."""
    text = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while text.readline():
        head = _read_head(text)
        block = text.read(int(head["Content-Length"]))
        text.read(4)
        inner = io.BytesIO(block)
        inner.readline()
        size = int(_read_head(inner)["Content-Length"])
        digest, revisit = head["WARC-Payload-Digest"].removeprefix("sha256:"), head["WARC-Type"] == "revisit"
        payload = None if revisit else inner.read()
        if hashlib.sha256(block).hexdigest() != head["WARC-Block-Digest"].removeprefix("sha256:") or (
            not revisit and hashlib.sha256(payload).hexdigest() != digest
        ):
            raise ValueError(f"record {head['WARC-Record-ID']} does not match its digest")
        number = lambda name: int(head[name]) if name in head else None
        yield number("Page-ID"), size, digest, head["WARC-Type"], number("Refers-To-Page-ID"), head.get("WARC-Target-URI"), payload


def write_archive(pages: DataFrame, id_column: str, url_column: str, html_column: str, folder: str | None = None, roll_bytes: int = 1 << 28, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` and return the manifest, one row per file.

    The payload is the html in UTF-8; null is empty.  Of equal payloads of at
    least 100 bytes, the page with the smallest id has the response and the
    others revisit it.  Rows that repeat this id and payload are responses too;
    where no page of a payload has an id, all are.  ``folder`` is a new folder
    or one of this archive alone; by default one is made in the shared folder.
    """
    folder = folder or run_dir(pages.sparkSession, "warc")
    rows = pages.select(
        pages[id_column].cast("long").alias("page_id"), pages[url_column].cast("string").alias("url"), F.coalesce(pages[html_column].cast("string").cast("binary"), F.lit(b"")).alias("payload")
    )
    digests = rows.filter(F.octet_length("payload") >= LEAST_SHARED).select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1 and refers_to is not null")
    revisits = digests.join(first, "digest").filter(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    revisits = saved(revisits.select(F.col("page_id").alias("of_page"), F.xxhash64("digest").alias("of_payload"), "refers_to").distinct(), "warc-revisits")
    same = F.col("page_id").eqNullSafe(F.col("of_page")) & (F.xxhash64(F.unhex(F.sha2("payload", 256))) == F.col("of_payload"))
    ordered = rows.join(revisits, same, "left").select("page_id", "url", "payload", "refers_to").repartitionByRange("page_id", F.xxhash64("payload")).sortWithinPartitions("page_id", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get()
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        out, done, number = None, [], 0

        def close() -> None:
            nonlocal out, number
            out.close()
            store.move(f"{base}/{temporary}", f"{base}/{name}")
            done.append((name, records, size, total.hexdigest()))
            out, number = None, number + 1

        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.columns, strict=True):
                if out is None:
                    name = f"pages-{task.partitionId():06d}-{number:05d}.warc.gz"
                    temporary = f".{name}.{task.taskAttemptId()}"
                    out, records, size, total = store.open_output_stream(f"{base}/{temporary}", compression=None), 0, 0, hashlib.sha256()
                data = write_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), refers_to.is_valid, date)
                out.write(data)
                total.update(data)
                records, size = records + 1, size + len(data)
                if size >= roll_bytes:
                    close()
        if out is not None:
            close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=["file", "records", "bytes", "sha256"])

    written = ordered.mapInArrow(run, MANIFEST)
    return saved(written.withColumn("folder", F.lit(folder)), "warc-manifest")


def read_archive(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the files in ``manifest``, digests checked; one row per page.

    A revisit has the size and digest of the payload it refers to, and a null payload.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        names = [f.split()[0] for f in RECORDS.split(", ")]
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for part in batches:
            for folder, file in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                store, base = open_store(folder)
                with store.open_input_file(f"{base}/{file}") as stream:
                    for record in read_records(stream):
                        rows.append(record if payloads else (*record[:-1], None))
                        held += len(rows[-1][-1] or b"")
                        if len(rows) >= 10_000 or held > 1 << 25:
                            yield batch()
                            rows, held = [], 0
        if rows:
            yield batch()

    files = max(1, manifest.count())
    return manifest.select("folder", "file").repartitionByRange(files, "file").mapInArrow(run, RECORDS)
