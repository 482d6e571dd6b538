from __future__ import annotations

import hashlib
import io
import zlib

from pyspark.sql import functions as F

from shoplens.llm import warc
from tests.llm.texts import ODD, prose

PAGES = "page_id long, url string, payload binary, file string"


def test_round_trip_with_revisits(spark):
    payloads = [(t or "").encode() for t in ODD] + [prose(1, 400).encode()] * 4 + [b"\r\n\r\nWARC/1.1\r\n" * 200] * 2
    pages = spark.createDataFrame([(i, None if i % 5 == 0 else f"http://x.example/{i}\r\nWARC-Type: no", p, "")
                                   for i, p in enumerate(payloads)], PAGES)
    records = warc.with_revisits(pages, "page_id", "payload").select(
        F.col("page_id").cast("string").alias("record_id"), F.col("url").alias("uri"), "payload",
        F.col("refers_to").cast("string").alias("refers_to"))
    files = warc.write_archives(records.repartition(3))
    assert files.agg(F.sum("records")).first()[0] == len(payloads)
    got = {int(r.record_id): r for r in warc.read_archives(files).collect()}
    assert len(got) == len(payloads)
    for i, payload in enumerate(payloads):
        equal = [k for k, p in enumerate(payloads) if p == payload]
        revisit = len(payload) >= 1000 and i != equal[-1]
        r = got[i]
        assert r.record_type == ("revisit" if revisit else "response")
        assert r.refers_to == (str(equal[-1]) if revisit else None)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload == (None if revisit else payload) and r.problem is None
        assert r.digest_ok is (None if revisit else True)


def archive(*records: bytes) -> bytes:
    packed = []
    for record in records:
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed.append(pack.compress(record) + pack.flush())
    return b"".join(packed)


def test_faulty_archives(monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 7)
    good = warc._record("a", "http://x.example/", b"hello" * 50, None)
    bad_digest = good.replace(b"hello", b"jello")
    whole = archive(good, bad_digest, good)
    got = list(warc.read_records(io.BytesIO(whole)))
    assert [r["digest_ok"] for r in got] == [True, False, True]
    for data, intact in ((whole[:-9], 3), (whole[:-40], 2), (archive(good, good[:-20]), 1), (archive(good, b"junk\r\n"), 1),
                         (archive(good) + b"not gzip", 1)):
        got = list(warc.read_records(io.BytesIO(data)))
        assert len(got) == intact + 1 and set(got[-1]) == {"problem"}
    assert list(warc.read_records(io.BytesIO(b""))) == []


def test_empty_table(spark):
    none = spark.createDataFrame([], "record_id string, uri string, payload binary, refers_to string")
    assert warc.read_archives(warc.write_archives(none)).count() == 0
