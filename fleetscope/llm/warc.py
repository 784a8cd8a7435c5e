"""WARC archives compressed with Zstandard, written from and read into DataFrames.

An archive begins with a skippable frame that holds its dictionary; behind it
every record is a frame of its own, so a reader can start at any record.
Each task writes its own archives to a shared folder and reports them; only
reported archives are read, so leftovers of a lost executor do no harm.

A null payload is empty.  Of records with equal payloads of at least
``SMALLEST_REVISITED`` bytes, the one with the smallest id is stored and the
others revisit it; shorter payloads are always stored.  A repeated id is
written as often as it occurs.  An empty table gives no archive.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.words import slices

SMALLEST_REVISITED = 100
#: Magic number of the skippable frame with the dictionary, and of any Zstandard frame.
DICTIONARY_FRAME, FRAME = 0x184D2A5D, 0xFD2FB528
DICTIONARY_BYTES = 16 << 10
DICTIONARY_RECORDS = 128  # first records of an archive that its dictionary is trained on
ARCHIVE_BYTES = 512 << 20  # uncompressed size after which a task begins another archive
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


class WarcError(ValueError):
    """An archive that breaks the format, with the place where it does."""


def record_uri(record_id: int) -> str:
    return f"<urn:record:{record_id}>"


def build_record(record_id: int, uri: str | None, payload: bytes, size: int, digest: str,
                 refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit without it."""
    block = b"" if refers_to is not None else HTTP_HEAD % len(payload) + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_uri(record_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {size}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in uri))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_uri(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one record, after checks of its version, headers, lengths and digest."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not found or not lines[0].startswith("WARC/1."):
        raise WarcError("a record does not begin with a WARC header")
    fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in fields:
            raise WarcError(f"a record has no {name}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise WarcError(f"{fields['warc-record-id']}: the block is not {length} bytes long")
    number = lambda name: int(fields[name].rstrip(">").rpartition(":")[2]) if name in fields else None
    out = {"record_id": number("warc-record-id"), "record_type": fields["warc-type"],
           "target_uri": fields.get("warc-target-uri"), "refers_to": number("warc-refers-to"), "payload": None,
           "payload_bytes": int(fields.get("warc-payload-length", 0)),
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:")}
    if out["record_type"] == "response":
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        stated = next((int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")),
                      len(payload))
        digest = hashlib.sha256(payload).hexdigest()
        if stated != len(payload) or out["payload_digest"] not in ("", digest):
            raise WarcError(f"{fields['warc-record-id']}: the payload does not have the stated length and digest")
        out |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}
    return out


class ArchiveWriter:
    """Writes records to one archive; the first ones wait until they have trained the dictionary."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.waiting, self.compressor, self.written, self.records = stream, [], None, 0, 0

    def add(self, record: bytes) -> None:
        self.records += 1
        self.written += len(record)
        if self.compressor:
            self.stream.write(self.compressor.compress(record))
            return
        self.waiting.append(record)
        if len(self.waiting) >= DICTIONARY_RECORDS:
            self._begin()

    def _begin(self) -> None:
        samples = [r[:DICTIONARY_BYTES] for r in self.waiting]
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
        except zstandard.ZstdError:  # too few samples: their own beginning serves as the dictionary
            trained = zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES])
        content = trained.as_bytes()
        self.stream.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
        for record in self.waiting:
            self.stream.write(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> None:
        if not self.compressor:
            self._begin()
        self.stream.close()


def read_records(stream: BinaryIO, piece: int = 1 << 20) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    start = stream.read(8)
    magic, length = struct.unpack("<II", start) if len(start) == 8 else (0, 0)
    dictionary, held = None, start
    if magic == DICTIONARY_FRAME:
        content = stream.read(length)
        if len(content) != length:
            raise WarcError("the dictionary is cut short")
        if content[:4] == struct.pack("<I", FRAME):
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, held = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while held or (held := stream.read(piece)):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(held))
            if frame.eof:
                held = frame.unused_data
                break
            if not (held := stream.read(piece)):
                raise WarcError("the last record is cut short")
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   payload: str = "html") -> DataFrame:
    """Archive every row of ``pages`` below ``folder``; returns the written archives (path, records)."""
    content = F.encode(F.coalesce(payload, F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("uri"), content.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    # most payloads occur once: only digests of several records take part in the join
    copies = (rows.where(F.col("size") >= SMALLEST_REVISITED).groupBy("digest")
              .agg(F.min("id").alias("stored"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    rows = rows.join(copies, "digest", "left").withColumn("refers_to", F.expr("if(stored < id, stored, null)"))
    rows = rows.withColumn("payload", F.expr("if(refers_to is null, payload, null)"))
    run = uuid.uuid4().hex[:8]

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        writer, done = None, []
        for whole in batches:
            for batch in slices(whole, "payload"):
                for r in batch.to_pylist():
                    if writer is None:
                        # another attempt of the task writes files of other names
                        path = f"{root.rstrip('/')}/{run}-{uuid.uuid4().hex}.warc.zst"
                        writer = ArchiveWriter(store.open_output_stream(path))
                    writer.add(build_record(r["id"], r["uri"], r["payload"] or b"", r["size"], r["digest"],
                                            r["refers_to"]))
                    if writer.written > ARCHIVE_BYTES:
                        writer.close()
                        done.append((path, writer.records))
                        writer = None
        if writer is not None:
            writer.close()
            done.append((path, writer.records))
        base = folder[:folder.index(":") + 1] + "//" if "://" in folder or folder.startswith("file:") else ""
        authority = folder.split("://", 1)[1].split("/", 1)[0] if "://" in folder else ""
        yield pa.RecordBatch.from_pydict({"path": pa.array([base + authority + p for p, _ in done], pa.string()),
                                          "records": pa.array([n for _, n in done], pa.int64())})

    columns = ["id", "uri", "payload", "size", "digest", "refers_to"]
    return rows.select(columns).mapInArrow(write, "path string, records long").checkpoint()


RECORD = {"record_id": pa.int64(), "record_type": pa.string(), "target_uri": pa.string(), "refers_to": pa.int64(),
          "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}


def read_archives(archives: DataFrame, path: str = "path", payloads: bool = True) -> DataFrame:
    """The records of all archives named in a column; ``payloads`` false leaves out the payload column."""
    kinds = {k: t for k, t in RECORD.items() if payloads or k != "payload"}
    names = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}

    def read(batches):
        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({k: pa.array([r[k] for r in rows], t) for k, t in kinds.items()})

        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, place = fs.FileSystem.from_uri(name)
                rows, size = [], 0
                with store.open_input_stream(place) as stream:
                    for data in read_records(stream):
                        rows.append(parse_record(data))
                        size += len(data)
                        if size > 16 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                yield batch_of(rows)

    return archives.select(path).mapInArrow(read, ", ".join(f"{k} {names[t]}" for k, t in kinds.items()))
