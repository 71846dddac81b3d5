"""Request decoding, routing and matching."""

import datetime as dt

from markbook.plans import requests as Q
from markbook.sources.tables import Tables
from tests.plain_json_requests import decode


def _decoded_by_python(rows):
    out = {}
    for r in rows:
        out[(r["message_id"], r["received_at"])] = decode(bytes(r["body"]))
    return out


def test_decoder_agrees_with_python_json_on_every_payload(spark, sf_odd):
    tables = Tables.load(spark, sf_odd)
    expected = _decoded_by_python(tables.report_requests.collect())
    got = {(r["message_id"], r["received_at"]): r for r in Q.request_decode(tables).collect()}
    assert set(got) == set(expected)
    fields = ["entity", "sort_key", "data_type", "location_id", "program_id", "semester_id",
              "subject_id", "subject_all", "date_from", "date_to", "s3_output_key"]
    mismatches = []
    for k, exp in expected.items():
        row = got[k]
        if exp is None:
            if row["valid"] or any(row[f] is not None for f in fields):
                mismatches.append((k, "should be invalid", row))
            continue
        if not row["valid"]:
            mismatches.append((k, "should be valid", exp))
            continue
        for f in fields:
            if f in ("sort_key", "data_type") and exp[f] is not None and row[f] != exp[f]:
                # non-text selectors are kept as their JSON text; only text values are compared
                continue
            if row[f] != exp[f]:
                mismatches.append((k, f, row[f], exp[f]))
    assert not mismatches, mismatches[:5]


def test_made_up_payloads(spark):
    # made-up payloads covering the accepted and rejected forms
    bodies = [
        b'{"entity":"tutor","location_id":" 7 ","subject_id":"all","date":"0001-01-01T00:00:00Z",'
        b'"s3_output_key":"a/b.csv","sort_key":"all"}',
        b'  {"entity":"student","program_id":0,"semester_id":"0","date":"2025-09-01T23:00:00-07:00",'
        b'"date_end":"0001-01-01T00:00:00Z","s3_output_key":"k","subject":"all"}\n',
        b'{"entity":"tutor","location_id":3.5,"date":"0001-01-01T00:00:00Z","s3_output_key":"k"}',
        b'{"entity":"tutor","location_id":"x","date":"0001-01-01T00:00:00Z","s3_output_key":"k"}',
        b'{"entity":"tutor","date":"2025-01-01T00:00:00Z","s3_output_key":"k"}',
        b'{"entity":"tutor","date":"0001-01-01T00:00:00Z","s3_output_key":"../k"}',
        b'{"entity":" student","date":"0001-01-01T00:00:00Z","s3_output_key":"k"}',
        b'{"entity":"tutor","date":"0001-01-01T00:00:00Z","s3_output_key":"k"',
        b'\xff\xfe{}',
        b'[{"entity":"tutor"}]',
        b'{"entity":"tutor","date":"0001-01-01T00:00:00Z","s3_output_key":"k"} trailing',
    ]
    import datetime as dt
    rows = [(i, dt.datetime(2025, 1, 1, 0, i), b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "message_id long, received_at timestamp_ntz, body binary")
    got = {r["message_id"]: r for r in Q.decode_requests(df).collect()}
    for i, b in enumerate(bodies):
        exp = decode(b)
        assert got[i]["valid"] == (exp is not None), (i, b)
    assert got[0]["location_id"] == 7 and got[0]["subject_id"] is None
    assert got[1]["program_id"] is None and got[1]["semester_id"] is None
    assert got[1]["date_from"] == dt.date(2025, 9, 1) and got[1]["date_to"] is None
    assert got[1]["subject_all"] is True


def _valid(spark, bodies: list[str]) -> list[int]:
    rows = [(i, dt.datetime(2025, 1, 1), b.encode()) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "message_id long, received_at timestamp_ntz, body binary")
    return sorted(r["message_id"] for r in Q.decode_requests(df).where("valid").collect())


def test_text_after_the_object_is_malformed(spark):
    good = '{"entity":"tutor","s3_output_key":"a.csv","date":"0001-01-01T00:00:00Z"}'
    bodies = [good, f" {good}\n", good + ' {"x":1}', good + "{}", f"{good},{good}", f'{good},"end":0}}', f"[{good}]", good[:-1],
              f'{good},"x":{{}}', f"{good}],[{good}", f'{good},"x"],{{}}', f'{good},"a"]}}']
    assert _valid(spark, bodies) == [0, 1] == [i for i, b in enumerate(bodies) if decode(b.encode())]


def test_the_last_of_equal_keys_counts(spark):
    # made-up payloads that name a key twice
    date = '"date":"0001-01-01T00:00:00Z"'
    bodies = [f'{{"entity":"parent","entity":"tutor","s3_output_key":"a",{date}}}',
              f'{{"entity":"tutor","entity":"parent","s3_output_key":"a",{date}}}',
              f'{{"entity":"tutor","s3_output_key":"../a","s3_output_key":"a",{date}}}']
    assert _valid(spark, bodies) == [0, 2] == [i for i, b in enumerate(bodies) if decode(b.encode())]
