"""WARC archives compressed with Zstandard: one frame per record, the dictionary in a leading skippable frame."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.shared_files import new_file, shared
from cardiolens.llm.words import slices
from cardiolens.session import checkpointed, work_path

#: Frame type that holds the dictionary of the frames after it.
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
ARCHIVE_BYTES = 64 << 20
#: The dictionary is trained on about this many pages, and at most this many characters of each.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 20_000, 64 << 10
READ_BYTES = 16 << 10


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for the samples' kind of text; empty when there is too little text to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s for s in samples if s]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with the payload, or a revisit that names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload; ValueError for a record whose headers or lengths are wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines if ": " in line)
    if not gap or not version.startswith("WARC/1.") or len(fields) != len(lines):
        raise ValueError("broken WARC header")
    if missing := {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} - fields.keys():
        raise ValueError(f"WARC header lacks {sorted(missing)}")
    size = int(fields["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['WARC-Record-ID']}: block of {len(rest) - 4} bytes, {size} declared")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    answer = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    if fields["WARC-Type"] == "response":
        if len(payload) != int(answer["Content-Length"]):
            raise ValueError(f"{fields['WARC-Record-ID']}: payload of {len(payload)} bytes, {answer['Content-Length']} declared")
        if "sha1:" + payload_digest(payload) != fields["WARC-Payload-Digest"]:
            raise ValueError(f"{fields['WARC-Record-ID']}: payload differs from its digest")
    return fields, answer, payload


class ArchiveWriter:
    def __init__(self, folder: str, dictionary: bytes, level: int = 3):
        self.system, self.path = new_file(folder, "pages", ".warc.zst")
        self.out, self.bytes, self.records = self.system.open_output_stream(self.path), 0, 0
        self.codec = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        if dictionary:
            self.out.write(DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary)

    def add(self, record: bytes) -> None:
        frame = self.codec.compress(record)
        self.out.write(frame)
        self.bytes, self.records = self.bytes + len(frame), self.records + 1

    def close(self) -> dict:
        self.out.close()
        return {"path": self.path, "records": self.records}


def read_records(stream) -> Iterator[bytes]:
    """The records of an archive, one frame each, read piecewise; a file cut short is an error."""
    data = stream.read(8)
    options = {}
    if data[:4] == DICTIONARY_MAGIC:
        content = stream.read(int.from_bytes(data[4:], "little"))
        if content[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary may itself be a frame
            content = zstandard.ZstdDecompressor().decompress(content, max_output_size=1 << 27)
        options, data = {"dict_data": zstandard.ZstdCompressionDict(content)}, b""
    codec = zstandard.ZstdDecompressor(**options)
    while data := data or stream.read(READ_BYTES):
        frame, parts = codec.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data
                break
            if not (data := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def sample_limit(pages: int) -> int:
    """The greatest 63-bit hash of a sampled page; about SAMPLE_PAGES have one as low, however many there are."""
    return (2**63 - 1) * SAMPLE_PAGES // max(pages, SAMPLE_PAGES)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of (page_id, url, html); one result row per archive: path, records.

    Payload: html in UTF-8, empty for null. Of rows with equal payloads, that
    with the largest page_id is stored in full and the others refer to it.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    sample = pages.where(F.shiftrightunsigned(F.xxhash64("page_id"), 1) <= sample_limit(pages.count())).select(F.substring("html", 1, SAMPLE_CHARS)).limit(2 * SAMPLE_PAGES)
    dictionary = spark.sparkContext.broadcast(train_dictionary([r[0].encode() for r in sample.collect()]))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    digests = pages.select("page_id", F.sha1("html").alias("digest"))
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(kept, "digest").where("page_id < refers_to").select("page_id", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, rows = None, []
        for piece in slices(batches, "html"):
            for row in piece.to_pylist():
                writer = writer or ArchiveWriter(folder, dictionary.value)
                writer.add(make_record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date))
                if writer.bytes >= ARCHIVE_BYTES:
                    rows, writer = [*rows, writer.close()], None
        if writer:
            rows.append(writer.close())
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("path", pa.string()), ("records", pa.int64())]))

    # Saved at once: a task that runs again writes another archive, and the saved names are those that count.
    return checkpointed(pages.join(revisits, "page_id", "left").mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    number = lambda urn: int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for row in batch.to_pylist():
                found = []
                with shared(folder)[0].open_input_stream(row["path"]) as stream:
                    for record in read_records(stream):
                        fields, answer, _ = parse_record(record)
                        found.append((number(fields["WARC-Record-ID"]), int(answer["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"], number(fields.get("WARC-Refers-To"))))
                if len(found) != row["records"]:
                    raise ValueError(f"{row['path']}: {len(found)} records, {row['records']} written")
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)

    spread = archives.repartition(max(1, archives.sparkSession.sparkContext.defaultParallelism * 4), "path")
    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages as archives in the session's shared folder and list the records read back from them."""
    folder = work_path(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder)
