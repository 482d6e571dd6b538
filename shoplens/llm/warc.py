"""Web archives: writing pages as WARC files and reading such files in sequence.

A file holds one gzip member per record. Archives are written and read by the tasks
through pyarrow's file systems, so any folder that all executors reach will do.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import fresh_folder, stored

READ_BYTES = 1 << 18
BATCH_BYTES = 8 << 20
SALTS = 8
FILES = "file string, records long, bytes long"
RECORDS = ("file string, record_id string, record_type string, uri string, refers_to string, "
           "payload_bytes long, payload_digest string, digest_ok boolean, payload binary, problem string")


def with_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int = 1000) -> DataFrame:
    """``pages`` with ``refers_to``: of equal payloads of ``min_bytes`` or more, the page with
    the largest id is archived in full, and the others refer to it.

    Payloads are compared by SHA-1 and length. Rows that repeat the largest id, and
    rows without an id, are archived in full.
    """
    digest = F.sha1(F.col(payload_col))
    size = F.octet_length(payload_col)
    first = (pages.where(size >= min_bytes).groupBy(digest.alias("_digest"), size.alias("_size"))
             .agg(F.max(id_col).alias("refers_to"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
             # One payload may be a third of all pages, so its pages are dealt out by a salt.
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    keyed = pages.withColumns({"_digest": digest, "_size": size,
                               "_salt": F.pmod(F.xxhash64(id_col), F.lit(SALTS)).cast("int")})
    return (keyed.join(first, ["_digest", "_size", "_salt"], "left").drop("_digest", "_size", "_salt")
            .withColumn("refers_to", F.when(F.col("refers_to") != F.col(id_col), F.col("refers_to"))))


def _record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record, as an HTTP response or as a revisit with the response's header alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    address = (uri or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
             f"WARC-Record-ID: <{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
             *([f"WARC-Target-URI: {address}"] if address else []),
             f"WARC-Payload-Digest: sha1:{digest}",
             *(["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                f"WARC-Refers-To: <{refers_to}>"] if refers_to else []),
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the columns ``record_id``, ``uri``, ``payload`` and ``refers_to`` as archives.

    ``record_id`` and ``refers_to`` are URIs. Each partition becomes one file of a name
    of its own. Returns the files that were finished: ``file``, ``records`` and ``bytes``. What a failed
    task left isn't listed. A null payload counts as empty.
    """
    folder = folder or fresh_folder(records, "warc")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, count, size = f"{path}/{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(name, compression=None) as out:
            for frame in frames:
                for row in frame.itertuples(index=False):
                    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = pack.compress(_record(row.record_id, row.uri, row.payload or b"",
                                                   row.refers_to)) + pack.flush()
                    out.write(member)
                    count, size = count + 1, size + len(member)
        yield pd.DataFrame({"file": [name], "records": [count], "bytes": [size]})

    return stored(records.select("record_id", "uri", "payload", "refers_to").mapInPandas(write, FILES),
                  "warc-files")


class Inflated:
    """Bytes of a file of gzip members, decompressed as they are read."""

    def __init__(self, stream):
        self.stream, self.held, self.left = stream, b"", b""
        self.member = None

    def _more(self) -> bool:
        """Decompress a further part into ``held``; false at the end of the file."""
        data = self.left or self.stream.read(READ_BYTES)
        self.left = b""
        if not data:
            if self.member is not None:
                raise ValueError("the last gzip member is cut off")
            return False
        self.member = self.member or zlib.decompressobj(31)
        self.held += self.member.decompress(data, READ_BYTES)
        self.left = self.member.unconsumed_tail
        if self.member.eof:
            self.left, self.member = self.member.unused_data, None
        return True

    def line(self) -> bytes | None:
        """The next line without its break, or None at the end."""
        while (end := self.held.find(b"\r\n")) < 0:
            if not self._more():
                if self.held:
                    raise ValueError("a header line is cut off")
                return None
        line, self.held = self.held[:end], self.held[end + 2:]
        return line

    def exactly(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in parts."""
        while size:
            if not self.held and not self._more():
                raise ValueError("a record is shorter than its Content-Length")
            part, self.held = self.held[:size], self.held[size:]
            size -= len(part)
            yield part


def _headers(source: Inflated) -> dict[str, str]:
    found = {}
    while line := source.line():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(stream) -> Iterator[dict]:
    """The records of one archive in order. What can't be read ends it, with a last row
    that has nothing but ``problem``."""
    source = Inflated(stream)
    try:
        while (version := source.line()) is not None:
            if not version:
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError("a record doesn't start with its version")
            head = _headers(source)
            block = b"".join(source.exactly(int(head.get("content-length", "0"))))
            if b"".join(source.exactly(4)) != b"\r\n\r\n":
                raise ValueError("a record is longer than its Content-Length")
            yield _described(head, block)
    except (ValueError, zlib.error) as error:
        yield {"problem": str(error)}


def _described(head: dict[str, str], block: bytes) -> dict:
    """What a record says of itself, with its payload's digest checked."""
    kind, payload, length = head.get("warc-type"), block, None
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = next((int(v) for n, _, v in (x.partition(b":") for x in http.split(b"\r\n"))
                       if n.strip().lower() == b"content-length" and v.strip().isdigit()), None)
    declared = head.get("warc-payload-digest", "").partition("sha1:")[2]
    stated = base64.b32decode(declared).hex() if declared else None
    revisit = kind == "revisit"
    own = None if revisit else hashlib.sha1(payload).hexdigest()
    return {"record_id": head.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
            "payload_bytes": length if revisit else len(payload), "payload_digest": own or stated,
            "digest_ok": None if revisit or not stated else own == stated,
            "payload": None if revisit else payload, "problem": None}


def read_archives(files: DataFrame, file_col: str = "file") -> DataFrame:
    """The records of all named archives, each file read in sequence by one task.

    ``payload_digest`` is lower-case hexadecimal SHA-1. A revisit has no payload; its length
    and digest are those of the full one. ``digest_ok`` says whether a payload has
    the digest its record declares. A row with ``problem`` stands for the unreadable rest of a file.
    """
    columns = [part.split()[0] for part in RECORDS.split(", ")]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name in frame["file"]:
                store, path = fs.FileSystem.from_uri(name)
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append({"file": name, **record})
                        size += len(record.get("payload") or b"") + 1000
                        if size >= BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    # A stated number of tasks, since names alone are so small that Spark would merge all into one.
    named = files.select(F.col(file_col).alias("file"))
    tasks = int(named.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return named.repartition(tasks, "file").mapInPandas(read, RECORDS)
