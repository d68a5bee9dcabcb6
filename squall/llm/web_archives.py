"""Web archives (WARC): writing pages, normalising monolithic gzip files, reading back.

An archive that is one gzip stream can only be read from its start. The
normaliser inflates such a stream once, writes every record as a gzip member of
its own and keeps a sidecar index of offsets, after which any record is one small
read. Archives are written through the file system that their address names, so
an executor reads what another one wrote."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.tables import per_batch, small_side, stored
from squall.sources.storage import run_dir

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
MIN_SHARED_BYTES = 100
INDEX = "record_id string, archive string, offset long, length long"
RECORDS = ("record_id string, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to string, payload binary")


def full_address(spark: SparkSession, folder: str) -> str:
    """``folder`` with the store that Spark resolves it to: executors then open the
    same place, also where the address names no store."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def open_path(address: str) -> tuple[fs.FileSystem, str]:
    if "://" in address or address.startswith("file:"):
        return fs.FileSystem.from_uri(address.replace("file:/", "file:///", 1) if not "://" in address else address)
    return fs.LocalFileSystem(), address


def record_name(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def page_of(record_id: str) -> Column:
    """The page_id in a :func:`record_name`; null for other ids."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def record(page_id: int, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of ``refers_to`` that keeps the HTTP head only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_name(page_id)), ("WARC-Date", date),
              ("WARC-Target-URI", " ".join((url or "").split())), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", record_name(refers_to)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_head(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:]) if k}


def split_records(stream):
    """(fields, whole record) for each record of an inflated stream, one at a time."""
    while True:
        line = stream.readline()
        while line in (b"\r\n", b"\n"):
            line = stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        head = [line]
        while (line := stream.readline()) not in (b"\r\n", b""):
            head.append(line)
        fields = parse_head(b"".join(head))
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) != size:
            raise EOFError(f"{fields.get('warc-record-id')} is cut short")
        yield fields, b"".join(head) + b"\r\n" + block + b"\r\n\r\n"


def first_copies(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) for pages whose payload of at least
    ``MIN_SHARED_BYTES`` bytes a page with a smaller id has too."""
    body = F.coalesce("html", F.lit(""))
    digests = stored(pages.where(F.octet_length(body) >= MIN_SHARED_BYTES).select("page_id", F.sha2(body, 256).alias("d")), "digests")
    first = digests.groupBy("d").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(digests.join(first, "d").where("page_id <> refers_to").select("page_id", "refers_to"), "revisits")


def write_monolithic(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as archives that are one gzip stream
    each and returns their addresses. Every attempt of a task writes files of its
    own, and only those of the attempt that succeeded are in the returned table.
    Records are dated by the moment of this call."""
    folder = full_address(pages.sparkSession, folder)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.join(small_side(first_copies(pages), 24), "page_id", "left")

    def write(batches):
        out, size, address = None, 0, None
        store, root = open_path(folder)
        store.create_dir(root, recursive=True)
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = gzip.GzipFile("", "wb", 1, store.open_output_stream(f"{root}/{name}", compression=None), 0)
                    address = f"{folder}/{name}"
                payload = html.encode()
                size += out.write(record(page_id, url, payload, hashlib.sha256(payload).hexdigest(), len(payload), refers_to, date))
                if size >= ARCHIVE_BYTES:
                    close(out)
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [address]})
        if out is not None:
            close(out)
            yield pa.RecordBatch.from_pydict({"archive": [address]})

    return stored(rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, "archive string"), "archives")


def close(out: gzip.GzipFile) -> None:
    raw = out.fileobj
    out.close()
    raw.close()


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites each archive (column ``archive``, a full address; one gzip stream or
    many, by any writer) with a gzip member per record, beside a sidecar ``.idx`` of
    JSON lines, and returns the index: (record_id, archive, offset, length). Reads
    each stream once and holds one record at a time."""
    folder = full_address(archives.sparkSession, folder)

    def of(batch):
        for address in batch.column(0).to_pylist():
            store, path = open_path(address)
            target, root = open_path(folder)
            target.create_dir(root, recursive=True)
            name, offset, index = f"{uuid.uuid4().hex}.warc.gz", 0, []
            with (store.open_input_stream(path, compression=None, buffer_size=READ_BYTES) as raw,
                  target.open_output_stream(f"{root}/{name}", compression=None) as out,
                  target.open_output_stream(f"{root}/{name}.idx", compression=None) as sidecar):
                for fields, whole in split_records(gzip.open(raw)):
                    member = gzip.compress(whole, 6, mtime=0)
                    out.write(member)
                    entry = (fields["warc-record-id"], f"{folder}/{name}", offset, len(member))
                    index.append(entry)
                    sidecar.write(json.dumps(dict(zip(("id", "offset", "length"), (entry[0], *entry[2:])))).encode() + b"\n")
                    offset += len(member)
                    if len(index) >= 10_000:
                        yield index_batch(index)
                        index = []
            if index:
                yield index_batch(index)

    n = max(1, archives.count())
    return stored(archives.repartition(n).mapInArrow(per_batch(of), INDEX), "archive_index")


def index_batch(index: list[tuple]) -> pa.RecordBatch:
    ids, archives, offsets, lengths = zip(*index)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, archives, offsets, lengths)],
                                      ["record_id", "archive", "offset", "length"])


def payload_of(fields: dict[str, str], block: bytes) -> tuple[int | None, str | None, bytes | None]:
    """(size, hex SHA-256, payload) of a record. HTTP messages lose their head; a
    revisit has no payload, and the size and digest it states, where it does."""
    message = fields.get("content-type", "").lower().startswith("application/http")
    http, _, body = block.partition(b"\r\n\r\n") if message else (b"", b"", block)
    kind, _, said = fields.get("warc-payload-digest", "").partition(":")
    said = said.lower() if kind.lower() == "sha256" and len(said) == 64 else None
    if fields["warc-type"] == "revisit":
        size = parse_head(http).get("content-length", "")
        return int(size) if size.isdecimal() else None, said, None
    digest = hashlib.sha256(body).hexdigest()
    if said not in (None, digest):
        raise ValueError(f"{fields['warc-record-id']} does not match its digest")
    return len(body), digest, body


def read_records(index: DataFrame) -> DataFrame:
    """(record_id, url, record_type, payload_bytes, payload_digest, refers_to,
    payload) for every row of an archive index, each read by its offset. A revisit
    has no payload; its size and SHA-256 digest are those that it states of the full
    one, null where it states none. A record without an address has a null url."""
    def of(batch):
        rows, at, file = [], None, None
        for record_id, archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            if archive != at:
                if file:
                    file.close()
                store, path = open_path(archive)
                at, file = archive, store.open_input_file(path)
            whole = zlib.decompress(file.read_at(length, offset), 31)
            head, _, block = whole.partition(b"\r\n\r\n")
            fields = parse_head(head)
            size, digest, payload = payload_of(fields, block[:int(fields["content-length"])])
            rows.append((record_id, fields.get("warc-target-uri"), fields["warc-type"], size, digest,
                         fields.get("warc-refers-to"), payload))
        if file:
            file.close()
        types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [
            "record_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"])

    return index.select("record_id", "archive", "offset", "length").mapInArrow(per_batch(of), RECORDS)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes ``pages`` (page_id, url, html; other columns are ignored) as WARC,
    normalises the archives and returns their records as read back, one per page,
    by ``page_id`` instead of record ids.
    A null html is an empty payload, a null url an empty address. Of pages with
    equal payloads of at least 100 bytes the one with the smallest page_id is
    the response that the others revisit. ``page_id`` must be unique and not null.
    Files go to a new folder of the shared storage unless ``folder`` names one."""
    folder = folder or run_dir(pages.sparkSession, "llm/warc")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    archives = write_monolithic(pages, f"{folder}/monolithic")
    records = read_records(normalise_archives(archives, f"{folder}/records"))
    return records.select(page_of("record_id").alias("page_id"), "url", "record_type", "payload_bytes", "payload_digest",
                          page_of("refers_to").alias("refers_to"), "payload")
