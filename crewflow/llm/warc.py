"""Web archives (WARC 1.1) compressed record by record with Zstandard.

An archive starts with a skippable frame that holds the compression
dictionary. Every record after it is one Zstandard frame of its own, so a
reader can start at any record and needs memory for one record only.

Archives are read and written by the tasks themselves, through
``pyarrow.fs``, which opens local, HDFS, S3 and GCS addresses. The folder must
be one that all executors share.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewflow.session import new_output_dir

# The skippable frame type that Zstandard web archives use for their dictionary, and the frame type of records.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
DICTIONARY_BYTES = 64 * 1024
# Pages read to build a dictionary: enough to fill it, however many pages there are.
DICTIONARY_PAGES = 400
ARCHIVE_BYTES = 256 * 1024 * 1024
LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_PREFIX = "urn:page:"

RECORD_SCHEMA = ("archive string, position long, record_id string, record_type string, target_uri string, "
                 "payload_digest string, payload_bytes long, refers_to string, payload binary, problem string")

_READ_BYTES = 1 << 20


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a folder address; a plain path is a local one."""
    if re.match(r"[a-z0-9+.-]+:", uri):
        return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return pyarrow.fs.LocalFileSystem(), uri


# --- writing ------------------------------------------------------------------

def mark_revisits(pages: DataFrame, id_col: str, payload: Column, min_bytes: int) -> DataFrame:
    """Add ``_sha1``, ``_bytes`` and ``_refers_to`` to each page.

    Of the pages with equal payloads of at least ``min_bytes`` bytes, the one
    with the largest id is stored whole. The others get its id in
    ``_refers_to``. Smaller payloads are always stored whole. Only payloads
    that occur twice take part in the join, and their table has one row each.
    """
    sized = (pages.withColumn("_payload", payload)
             .withColumn("_bytes", F.octet_length("_payload").cast("long"))
             .withColumn("_sha1", F.sha1("_payload")))
    last = (sized.where(F.col("_bytes") >= min_bytes)
            .groupBy("_sha1").agg(F.max(id_col).alias("_last"), F.count(F.lit(1)).alias("_copies"))
            .where(F.col("_copies") > 1).select("_sha1", "_last"))
    large = F.when(F.col("_bytes") >= min_bytes, F.col("_sha1"))
    return (sized.withColumn("_key", large)
            .join(last.withColumnRenamed("_sha1", "_key"), "_key", "left")
            .withColumn("_refers_to", F.when(F.col("_last") != F.col(id_col), F.col("_last")))
            .drop("_key", "_last"))


def build_dictionary(pages: DataFrame, payload: Column) -> bytes:
    """A compression dictionary from a bounded number of pages.

    Text that pages share, such as their markup, is then stored once. With
    too few pages to train on, their beginnings themselves are the dictionary.
    """
    rows = pages.select(F.substring(payload, 1, 8192).alias("start")).limit(DICTIONARY_PAGES).collect()
    samples = [bytes(row.start) for row in rows if row.start]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def base32_digest(sha1_hex: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def record_bytes(page_id: object, url: str | None, payload: bytes, sha1_hex: str, refers_to: object) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP headers only."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"{PAGE_ID_PREFIX}{page_id}"
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", f"<{name}>"),
               ("Content-Type", "application/http; msgtype=response"),
               ("WARC-Payload-Digest", base32_digest(sha1_hex)),
               ("Content-Length", str(len(block)))]
    if url:
        headers.insert(2, ("WARC-Target-URI", re.sub(r"\s", lambda space: f"%{ord(space[0]):02X}", url)))
    if refers_to is not None:
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{PAGE_ID_PREFIX}{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{key}: {value}\r\n" for key, value in headers) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 1000,
                   archive_bytes: int = ARCHIVE_BYTES) -> list[str]:
    """Write one record per page and return the names of the finished archives.

    Each task writes archives of its own and starts a new one after
    ``archive_bytes``. Names are new for every attempt, so an attempt that was
    lost leaves files that no later reader is told about. Null HTML is an
    empty payload; a null url leaves out the target header; other columns are
    ignored. The returned list has one short name per archive.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    dictionary = build_dictionary(pages, payload)
    file_system, path = open_folder(folder)
    file_system.create_dir(path, recursive=True)
    marked = mark_revisits(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                                        F.col(html_col).alias("html")),
                           "id", F.coalesce("html", F.lit("")).cast("binary"), min_revisit_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = open_folder(folder)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        out, name, names = None, "", []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    out = file_system.open_output_stream(f"{path}/{name}", compression=None)
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                out.write(compressor.compress(record_bytes(*row)))
                if out.tell() >= archive_bytes:
                    out.close()
                    names.append(name)
                    out = None
        if out is not None:
            out.close()
            names.append(name)
        yield pa.RecordBatch.from_pydict({"archive": pa.array(names, pa.string())})

    rows = marked.select("id", "url", "_payload", "_sha1", "_refers_to")
    return sorted(row.archive for row in rows.mapInArrow(write, "archive string").collect())


# --- reading ------------------------------------------------------------------

def split_frames(stream: pa.NativeFile) -> Iterator[bytes]:
    """The decompressed records of an archive, one per frame, after its dictionary frame."""
    magic, size = struct.unpack("<II", stream.read(8) or bytes(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("no dictionary frame at the start")
    dictionary = stream.read(size)
    if len(dictionary) != size:
        raise ValueError("the dictionary frame is cut off")
    if dictionary[:4] == struct.pack("<I", FRAME_MAGIC):
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary, max_output_size=1 << 27)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    rest = b""
    while True:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            data = rest or stream.read(_READ_BYTES)
            rest = b""
            if not data:
                if parts:
                    raise ValueError("the last record is cut off")
                return
            parts.append(frame.decompress(data))
        rest = frame.unused_data
        yield b"".join(parts)


def parse_headers(head: bytes) -> dict[str, str]:
    headers = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        key, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"a header line without a colon: {line[:40]!r}")
        headers[key.strip().lower()] = value.strip()
    return headers


def parse_record(record: bytes) -> dict:
    """Fields of one record; raises ValueError for a record that breaks the format."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not gap or not re.fullmatch(rb"WARC/1\.[01]", version):
        raise ValueError("no WARC header")
    headers = parse_headers(lines)
    for needed in ("warc-type", "warc-record-id", "content-length"):
        if needed not in headers:
            raise ValueError(f"no {needed} header")
    if not headers["content-length"].isdecimal():
        raise ValueError("content-length is not a number")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"content-length is {length}, the block has {max(0, len(rest) - 4)} bytes")
    block, kind = rest[:length], headers["warc-type"]
    fields = {"record_id": headers["warc-record-id"].strip("<>"), "record_type": kind,
              "target_uri": headers.get("warc-target-uri"), "refers_to": None, "payload": block,
              "payload_bytes": length}
    if kind in ("response", "revisit"):
        http, _, body = block.partition(b"\r\n\r\n")
        stated = parse_headers(http.partition(b"\r\n")[2]).get("content-length")
        fields |= {"payload": body if kind == "response" else None,
                   "payload_bytes": int(stated) if stated and stated.isdecimal() else len(body)}
        if kind == "response" and fields["payload_bytes"] != len(body):
            raise ValueError(f"the HTTP length is {fields['payload_bytes']}, the payload has {len(body)} bytes")
        if "warc-refers-to" in headers:
            fields["refers_to"] = headers["warc-refers-to"].strip("<>")
    digest = headers.get("warc-payload-digest", "")
    fields["payload_digest"] = (base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") and len(digest) == 37
                                else digest.removeprefix("sha1:") or None)
    if kind == "response" and digest.startswith("sha1:"):
        if hashlib.sha1(fields["payload"]).hexdigest() != fields["payload_digest"]:
            raise ValueError("the payload does not have the stated digest")
    return fields


def read_archives(spark: SparkSession, folder: str, names: list[str], payloads: bool = True) -> DataFrame:
    """All records of the named archives, with the columns of ``RECORD_SCHEMA``.

    Every record's version, headers, lengths and payload digest are checked.
    A record that fails keeps its row: ``problem`` says what is wrong and the
    other fields are null. What follows a frame that cannot be decompressed is
    out of reach, so such an archive ends with a row naming the problem.
    Without ``payloads``, that column is null and only checked.
    """
    schema = pa.schema([("archive", pa.string()), ("position", pa.int64()), ("record_id", pa.string()),
                        ("record_type", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary()),
                        ("problem", pa.string())])

    def records(file_system: pyarrow.fs.FileSystem, path: str, name: str) -> Iterator[dict]:
        position = 0
        try:
            with file_system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for record in split_frames(stream):
                    try:
                        fields = parse_record(record)
                    except ValueError as wrong:
                        fields = {"problem": str(wrong)}
                    if not payloads:
                        fields["payload"] = None
                    yield fields | {"archive": name, "position": position}
                    position += 1
        except (ValueError, zstandard.ZstdError) as wrong:
            yield {"archive": name, "position": position, "problem": str(wrong)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                for fields in records(file_system, path, name):
                    rows.append(fields)
                    size += 200 + len(fields.get("payload") or b"")
                    if size >= 16 * _READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    listed = spark.createDataFrame([(name,) for name in names], "archive string")
    return listed.repartition(max(1, len(names))).mapInArrow(read, RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 1000) -> DataFrame:
    """Archive ``pages`` (page_id, url, html), read the archives back and return one row per page.

    ``payload_bytes`` and ``payload_digest`` describe the full payload also
    for a revisit, whose ``refers_to`` is the page that holds it.
    """
    spark = pages.sparkSession
    folder = folder or new_output_dir(spark, "web_archives")
    names = write_archives(pages, folder, min_revisit_bytes=min_revisit_bytes)
    records = read_archives(spark, folder, names, payloads=False)
    page_of = lambda column: F.expr(f"try_cast(substring({column}, {len(PAGE_ID_PREFIX) + 1}) AS BIGINT)")
    return records.select(page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page_of("refers_to").alias("refers_to"), "target_uri", "archive", "position", "problem")
