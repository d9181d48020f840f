"""WARC archives: write pages, give every record its own gzip member, read records back by offset.

Spark writes each archive as one gzip stream.  Such a file can only be read
from its start, so the normaliser inflates it once, writes every record as a
gzip member of its own, and beside the archive an index of the members' places.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.llm.tables import bloom_filter, filter_blocks, with_membership, written
from starsieve.llm.words import text_slices
from starsieve.session import work_path

CHUNK = 1 << 20
LEVEL = 6
RECORD_END = "\r\n\r\n"
PAGE = "<urn:page:"  # starts the record id of a page with an id; a page without one gets a random UUID
_UNSAFE = re.compile(r"[\x00-\x20\x7F]")
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> str:
    """A response record with its payload, or a revisit record that only names the response."""
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record_id = f"{PAGE}{page_id}>" if page_id is not None else f"<{uuid.uuid4().urn}>"
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (len(payload) if refers_to is None else 0)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {PAGE}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines) + "\r\n\r\n" + http + (html if refers_to is None else "")


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, refers_to) of pages whose payload a page with a larger id has too."""
    prints = written(pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha1("html").alias("print")), "payloads")
    groups = written(prints.groupBy("print").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"), "payload-groups")
    return written(prints.join(groups, "print").where("page_id <> refers_to").select("page_id", "refers_to").distinct(), "revisits")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2000-01-01T00:00:00Z", records_per_file: int = 20_000) -> None:
    """Write pages (page_id, url, html) as WARC files, each one gzip stream.

    Of equal payloads of at least ``least_bytes`` bytes the page with the
    largest id is the response, the others are revisits of it.  A null html is
    an empty payload.  A page with a null page_id is always a response of its
    own, and is read back with a null page_id.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    revisits = _revisits(pages, least_bytes)
    # Only pages that may be revisits are shuffled to learn what they refer to.
    blocks = filter_blocks(revisits.count())
    marked = with_membership(pages, F.col("page_id"), bloom_filter(revisits.select("page_id"), blocks), blocks, "_again")
    clear = marked.where("NOT _again").drop("_again").withColumn("refers_to", F.lit(None).cast("long"))
    known = clear.unionByName(marked.where("_again").drop("_again").join(revisits, "page_id", "left"))

    def records(batches):
        for batch in batches:
            for part in text_slices(batch, "html"):
                rows = zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")))
                yield pa.RecordBatch.from_arrays([pa.array([_record(*row, date) for row in rows], pa.string())], ["value"])

    known.mapInArrow(records, "value string").write.option("compression", "gzip").option("lineSep", RECORD_END).option(
        "maxRecordsPerFile", records_per_file).text(path)


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI as Spark gives it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def _inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    gzip = zlib.decompressobj(31)
    while data := stream.read(CHUNK):
        while data:
            yield gzip.decompress(data, CHUNK)
            data = gzip.unconsumed_tail
            if gzip.eof:
                data, gzip = gzip.unused_data, zlib.decompressobj(31)
    yield gzip.flush()


def _header(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def raw_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and full bytes of each record of a gzip stream; holds one record at a time."""
    data, pieces = bytearray(), _inflated(stream)

    def more() -> None:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("the archive ends within a record")
        data.extend(piece)

    while True:
        while not data.lstrip(b"\r\n"):
            data.clear()
            piece = next(pieces, None)
            if piece is None:
                return
            data.extend(piece)
        del data[:len(data) - len(data.lstrip(b"\r\n"))]
        searched = 0
        while (end := data.find(b"\r\n\r\n", searched)) < 0:
            searched = max(0, len(data) - 3)
            more()
        header = _header(bytes(data[:end]))
        size = end + 4 + int(header["content-length"])
        while len(data) < size:
            more()
        yield header, bytes(data[:size])
        del data[:size]


def _normalize(source: str, target: str, level: int) -> int:
    """Rewrite one archive with a member per record, and its index; both appear under their names only when whole."""
    files, at = _opened(source)
    out_files, out = _opened(target)
    attempt = f"{out.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    offset = count = 0
    with files.open_input_stream(at, compression=None) as stream, out_files.open_output_stream(attempt, compression=None) as archive, \
            out_files.open_output_stream(attempt + ".index", compression=None) as index:
        for header, record in raw_records(stream):
            gzip = zlib.compressobj(level, zlib.DEFLATED, 31)
            member = gzip.compress(record + RECORD_END.encode()) + gzip.flush()
            archive.write(member)
            index.write((json.dumps({"offset": offset, "length": len(member), "type": header.get("warc-type"), "id": header.get("warc-record-id"),
                                     "url": header.get("warc-target-uri")}) + "\n").encode())
            offset += len(member)
            count += 1
    out_files.move(attempt + ".index", out + ".index")
    out_files.move(attempt, out)
    return count


def normalize_archives(spark: SparkSession, source: str, target: str, level: int = LEVEL) -> int:
    """Rewrite every .gz archive in folder ``source`` to folder ``target``; returns the number of records.

    ``target`` gets NAME.warc.gz and NAME.warc.gz.index for each file.  A task
    that runs again replaces its own files with equal ones.
    """
    files, at = _opened(target)
    files.create_dir(at, recursive=True)

    def rewrite(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                name = re.sub(r"(\.txt|\.warc)?\.gz$", ".warc.gz", path.rpartition("/")[2])
                yield pa.RecordBatch.from_arrays([pa.array([_normalize(path, f"{target}/{name}", level)], pa.int64())], ["records"])

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")  # the content is not read here
    return archives.mapInArrow(rewrite, "records long").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def _parsed(header: dict[str, str], record: bytes) -> tuple:
    """A record's row; digest and size of a response are taken from its payload."""
    block = record[record.index(b"\r\n\r\n") + 4:]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda field: int(header[field].removeprefix(PAGE).rstrip(">")) if header[field].startswith(PAGE) else None
    if header["warc-type"] == "revisit":
        size, digest = int(_header(http)["content-length"]), header["warc-payload-digest"].removeprefix("sha1:")
        return number("warc-record-id"), header.get("warc-target-uri"), "revisit", number("warc-refers-to"), size, digest
    return number("warc-record-id"), header.get("warc-target-uri"), "response", None, len(payload), payload_digest(payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record of normalised archives, each read through the index at its own offset."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def read(batches):
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                files, at = _opened(uri)
                rows = []
                with files.open_input_file(at) as archive, files.open_input_stream(at + ".index", compression=None) as index:
                    for line in index.read().splitlines():
                        place = json.loads(line)
                        member = zlib.decompress(archive.read_at(place["length"], place["offset"]), 31)
                        header = _header(member[:member.index(b"\r\n\r\n")])
                        rows.append(_parsed(header, member[:-len(RECORD_END)]))
                for at in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[at:at + 10_000]), schema)], schema=schema)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path).select("path")
    return archives.mapInArrow(read, RECORDS)


def archived(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages to archives in the shared working folder, normalise those, and read all records back."""
    spark = pages.sparkSession
    streams, members = work_path(spark, "warc-streams"), work_path(spark, "warc-members")
    write_archives(pages, streams, least_bytes)
    normalize_archives(spark, streams, members)
    return read_archives(spark, members)
