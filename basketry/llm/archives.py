"""Write web captures as WARC archives in Zstandard, and read such archives back.

An archive starts with a skippable frame that holds its dictionary; then each
record is a frame of its own. Tasks stream archives to and from the shared stage
folder, one record at a time.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import stage_folder, written

#: Magic number of the skippable frame that holds a dictionary, bytes of a dictionary, and bytes of payload it is trained on.
DICTIONARY, DICTIONARY_SIZE, TRAINING = 0x184D2A5D, 16_384, 2_000_000
#: Least payload that is stored once for all records that share it.
SHARED = 100
_READ, _BATCH = 1 << 20, 16 << 20
_RECORD = "type string, record_id string, target_uri string, payload_digest string, refers_to string, payload_bytes long, payload binary, problem string"


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a URI in the form that Hadoop gives."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":/" in path else f"file://{path}")


def record(kind: str, record_id: str, uri: str | None, payload: bytes, digest: str, date: str, refers_to: str | None = None) -> bytes:
    """A WARC record of an HTTP response; a revisit has its headers, without the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if kind == "response":
        block += payload
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """Fields of a record; problem says what is wrong with its headers or lengths, if anything."""
    out = dict.fromkeys(x.split()[0] for x in _RECORD.split(", "))
    head, end, rest = raw.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    out |= {
        "type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
    }
    size = fields.get("content-length", "")
    if not end or not first.startswith("WARC/"):
        return out | {"problem": "no WARC header"}
    if missing := [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(k)]:
        return out | {"problem": f"no {', '.join(missing)}"}
    if not size.isdecimal() or len(rest) != int(size) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": "wrong content-length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    told = re.search(rb"(?im)^content-length: *(\d+)", http)
    out |= {"payload": payload, "payload_bytes": int(told[1]) if told else len(payload)}
    if out["type"] == "response" and out["payload_bytes"] != len(payload):
        return out | {"problem": "wrong length of the payload"}
    if out["type"] == "response" and out["payload_digest"] not in (None, hashlib.sha256(payload).hexdigest()):
        return out | {"problem": "wrong payload digest"}
    return out


def frames(stream) -> Iterator[bytes]:
    """Content of each frame of an archive, decoded with the dictionary of its leading skippable frame."""
    data = stream.read(_READ)
    given = None
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY:
        size = struct.unpack("<I", data[4:8])[0]
        while len(data) < 8 + size and (more := stream.read(_READ)):
            data += more
        raw, data = data[8 : 8 + size], data[8 + size :]
        if raw[:4] == zstandard.FRAME_HEADER:
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        given = zstandard.ZstdCompressionDict(raw)
    decoder = zstandard.ZstdDecompressor(dict_data=given)
    data = data or stream.read(_READ)
    while data:
        one, parts = decoder.decompressobj(), []
        while True:
            parts.append(one.decompress(data))
            if one.eof:
                data = one.unused_data or stream.read(_READ)
                break
            data = stream.read(_READ)
            if not data:
                raise EOFError("the last frame is cut off")
        yield b"".join(parts)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of ``archives`` (path), in the order of each archive.

    Returns type, record_id, target_uri, payload_digest, refers_to, payload_bytes,
    payload and problem, which is null for a sound record. A revisit has no payload
    but its full length. An archive that cannot be decoded further ends with a row
    that has nothing but the problem; null paths are ignored.
    """

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [x.split()[0] for x in _RECORD.split(", ")]
        for path in (p for b in batches for p in b["path"]):
            system, name = _open(path)
            rows, held = [], 0
            with system.open_input_stream(name, compression=None) as stream:
                try:
                    for raw in frames(stream):
                        rows.append(parse(raw))
                        held += len(raw)
                        if held > _BATCH:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                except (zstandard.ZstdError, EOFError) as e:
                    rows.append({"problem": f"{path}: {e}"})
            yield pd.DataFrame(rows, columns=columns)

    return archives.where("path is not null").select("path").mapInPandas(of, _RECORD)


def write_archives(captures: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``captures`` (record_id, refers_to, url, payload, digest) to ``folder``, an archive for each partition.

    Returns the paths. Archives have new names, so one that a lost task left behind
    is never read.
    """

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target = None
        for batch in batches:
            rows = (
                record("revisit" if r.refers_to else "response", r.record_id, r.url, r.payload, r.digest, date, r.refers_to)
                for r in batch.itertuples(index=False)
            )
            if target is None and len(batch):
                path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                system, name = _open(path)
                system.create_dir(name.rpartition("/")[0], recursive=True)
                target = system.open_output_stream(name, compression=None)
                first, size = [], 0
                for raw in rows:
                    first.append(raw)
                    size += len(raw)
                    if size > TRAINING:
                        break
                try:
                    given = zstandard.train_dictionary(DICTIONARY_SIZE, first)
                except zstandard.ZstdError:  # too little to learn from
                    given = zstandard.ZstdCompressionDict(b"".join(first)[:DICTIONARY_SIZE], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                target.write(struct.pack("<II", DICTIONARY, len(given)) + given.as_bytes())
                coder = zstandard.ZstdCompressor(dict_data=given)
                for raw in first:
                    target.write(coder.compress(raw))
            for raw in rows:
                target.write(coder.compress(raw))
        if target is not None:
            target.close()
            yield pd.DataFrame({"path": [path]})

    return written(captures.select("record_id", "refers_to", "url", "payload", "digest").mapInPandas(of, "path string"), "archives")


def archive_pages(pages: DataFrame, folder: str, date: str, shared: int = SHARED) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives and return their paths.

    Of pages with equal payloads of at least ``shared`` bytes, that with the least
    page_id is stored as a response and the others as revisits of it; rows that
    repeat its id are responses too. A null html is empty, a null url has no header
    and a null page_id an empty number. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = rows.where(F.length("payload") >= shared)
    least = large.groupBy("digest").agg(F.min("page_id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    again = F.col("least").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("least"))
    named = rows.join(least, "digest", "left").select(
        name("page_id").alias("record_id"), F.when(again, name("least")).alias("refers_to"), "url", "payload", "digest"
    )
    return write_archives(named, folder, date)


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """The pages table, written as archives and read back: one row for each record."""
    target = f"{stage_folder(spark, 'warc')}-{uuid.uuid4().hex[:12]}"
    paths = archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), target, "2024-01-01T00:00:00Z")
    number = lambda c: F.expr(f"try_cast(substring({c}, 10) as long)")
    return read_archives(paths).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"), "target_uri", "problem",
    )
