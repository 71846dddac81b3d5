"""Substitutes, expected sessions and tutors entered twice, on made-up rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from markbook import jobs
from markbook.plans import staffing as SF
from markbook.plans.serving import stored_in
from markbook.sources.tables import Tables
from tests.conftest import data_root

SESSIONS = "id long, tutor_id long, location_id long, subject_id long, session_date timestamp_ntz, duration long"
TUTORS = "id long, first_name string, last_name string"


def _tables(spark, sessions, tutors) -> Tables:
    s = spark.createDataFrame(sessions, SESSIONS)
    for name, kind in [("program_id", "long"), ("semester_id", "long"), ("substitute", "boolean"), ("student_count", "long"),
                       ("start_time", "string"), ("notes", "string")]:
        s = s.withColumn(name, F.lit(None).cast(kind))
    return Tables.from_frames(spark, sessions=s, tutors=spark.createDataFrame(tutors, TUTORS))


def _at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, minute)


def test_free_tutors_by_experience(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SF, "FIRST_CHOICE", 1)  # so that several rounds are needed
    taught = [(i, tutor, 1, 7, _at(1, 8 + i % 9), 30) for i, tutor in enumerate([1] * 5 + [2] * 4 + [3] * 3 + [4] * 2 + [5, 5])]
    busy = [(100, 1, 9, 9, _at(10, 9), 60),    # ends as the open session starts
            (101, 2, 9, 9, _at(10, 10, 59), 60),  # overlaps by a minute
            (102, 3, 9, 9, _at(10), 30),       # only the day was entered
            (103, 4, 9, 9, _at(10, 11), 60),   # starts as it ends
            (104, 5, 9, 9, _at(9, 23, 30), 11 * 60)]  # runs past midnight into it
    opened = [(200, None, 1, 7, _at(10, 10), 60), (201, 999, 1, 7, _at(10, 12), 0), (202, None, 1, 7, None, 60),
              (203, None, 1, None, _at(10, 10), 60), (204, None, 2, 7, _at(10, 10), 60), (205, None, 1, 7, _at(20, 10), 60)]
    tables = _tables(spark, taught + busy + opened, [(i, "a", "b") for i in range(1, 6)])
    got = sorted(map(tuple, SF.substitute_candidates(tables, stored_in(str(tmp_path))).collect()))
    assert got == [(200, 1, 1, 5), (200, 2, 4, 2), (205, 1, 1, 5), (205, 2, 2, 4), (205, 3, 3, 3)]


def test_forecast_beats_the_plain_guess(spark):
    tables_dir = os.path.join(data_root(), "sf0.1")
    first, last = jobs.FORECAST_DAYS
    forecast = {(r[0], r[1]): r[2] for r in jobs.session_demand_forecast(spark, tables_dir).collect()}
    counts = (Tables.load(spark, tables_dir).sessions.groupBy("location_id", F.to_date("session_date").alias("day")).count()
              .where(F.col("day").isNotNull()).collect())
    held = {(r[0], r[1]): r[2] for r in counts}
    locations = {place for place, day in held if day < first}
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    assert set(forecast) == {(place, day) for place in locations for day in days} and min(forecast.values()) >= 0
    real = {key: held.get(key, 0) for key in forecast}
    start = dt.date(2024, 8, 26)
    guess = {place: sum(n for (p, day), n in held.items() if p == place and start <= day < first) / 248 for place in locations}
    error = sum((forecast[k] - n) ** 2 for k, n in real.items())
    assert abs(sum(forecast.values()) / sum(real.values()) - 1) < 0.15
    assert error < 0.8 * sum((guess[k[0]] - n) ** 2 for k, n in real.items())


def test_forecast_without_sessions(spark):
    one = _tables(spark, [(1, 1, 4, 7, dt.datetime(2020, 1, 1, 9), 60)], [])
    days = (dt.date(2025, 5, 1), dt.date(2025, 5, 2))
    assert [tuple(r) for r in SF.session_demand_forecast(one, *days).orderBy("day").collect()] == [(4, d, 0.0) for d in days]
    assert SF.session_demand_forecast(_tables(spark, [], []), *days).count() == 0


def test_tutors_entered_twice_become_one(spark):
    people = {1: [(1, "Ana María", "López-Ruiz"), (7, " ana maria", "LOPEZ RUIZ ")],
              2: [(2, "Bernadette", "Okonkwo"), (8, "Bernadete", "Okonkwo"), (12, "BERNADETE", "Okonkwo")],
              3: [(3, "Bernadette", "Okonkwa")],  # one letter apart, but elsewhere
              4: [(4, "Li", "Wu")], 5: [(5, "Li", "Wo")],  # too short for a slip
              6: [(6, None, "Wu")], 9: [(9, None, "Wu")]}
    tutors = [t for entries in people.values() for t in entries]
    place = {3: 2}
    sessions = [(10 * t + k, t, place.get(t, 1), 1, _at(1, 9), 30) for t, *_ in tutors for k in range(t % 3 + 1)]
    sessions += [(999, None, 1, 1, _at(1), 30), (998, 77, 1, 1, _at(1), 30)]
    got = {r["person_id"]: r for r in SF.tutor_identity_merge(_tables(spark, sessions, tutors)).collect()}
    assert {i: r["tutor_ids"] for i, r in got.items()} == {i: [t for t, *_ in entries] for i, entries in people.items()}
    assert got[1]["first_name"] == "Ana María" and sum(r["sessions"] for r in got.values()) == len(sessions) - 2
    assert got[2]["sessions"] == 3 + 3 + 1 and got[2]["minutes"] == 7 * 30
