"""Property tests: random inputs, checked against an exact round trip or a law."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import quality
from shoplens.operators.cleaning import normalize_missing
from shoplens.schemas import SCHEMAS, SESSIONS
from shoplens.sources import delivery
from tests.fixture import hand_store, rows

# Field text drawn from characters that stress CSV quoting, plus a few letters.
FIELD = st.text(alphabet=st.sampled_from(list(',"ab \tü漢\\N')), max_size=8)
LINES = st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=40)
SLOW = settings(max_examples=10, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture,
                                       HealthCheck.too_slow])


@SLOW
@given(LINES, st.booleans())
def test_split_round_trips_csv_writer_output(spark, records, crlf):
    texts = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        texts.append(buf.getvalue() + ("\r" if crlf else ""))
    df = spark.createDataFrame([(i, "products.csv", i + 2, t) for i, t in enumerate(texts)],
                               "line_id bigint, file_name string, line_no int, line string")
    got = {r.line_no: r.fields for r in delivery.read_raw_csv(df).collect()}
    for i, fields in enumerate(records):
        assert got[i + 2] == fields, texts[i]


MARKETING = st.sampled_from(["NULL", "\\N", "", " ", "null", " NULL", "search", None])


@SLOW
@given(st.lists(st.tuples(MARKETING, MARKETING, MARKETING, MARKETING), min_size=1,
                max_size=30))
def test_normalizing_is_idempotent_and_clears_markers(spark, values):
    base = rows()[SESSIONS][0]
    data = [(i, base[1], base[2], base[3], s, c, t, base[7], r)
            for i, (s, c, t, r) in enumerate(values)]
    sessions = spark.createDataFrame(data, SCHEMAS[SESSIONS])
    once = normalize_missing(sessions)
    twice = normalize_missing(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    store = hand_store(spark).replace(sessions=once)
    assert quality.dq_unnormalized_marketing(store).collect()[0].issue_count == 0
    kept = {v for row in once.collect() for v in row[4:7] + (row[8],)}
    assert kept <= {" ", "null", " NULL", "search", None}
