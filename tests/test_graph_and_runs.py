"""Connected components and absence runs against brute-force versions."""

import datetime as dt

from pyspark.sql import functions as F

from markbook.operators.components import connected_components
from markbook.operators.runs import longest_runs
from markbook.plans.attendance import co_attendance_groups
from markbook.sources.tables import Tables


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for m, g in pairs:
        find(m)
        by_group.setdefault(g, []).append(m)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {m: find(m) for m in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {m: (c, sizes[c]) for m, c in comp.items()}


def test_components_on_made_up_edges(spark):
    pairs = [(5, "a"), (3, "a"), (3, "b"), (9, "b"), (7, "c"), (8, "d"), (8, "d"), (2, "e"),
             (11, "e"), (11, "f"), (1, "f"), (4, "g")]
    df = spark.createDataFrame(pairs, "m long, g string")
    got = {r["m"]: (r["component"], r["size"])
           for r in connected_components(df, "m", "g").collect()}
    assert got == _union_find(pairs)


def test_a_long_chain_is_one_component(spark):
    pairs = [(m, g) for m in range(1000) for g in (m, m + 1)]
    df = spark.createDataFrame(pairs, "m long, g long")
    assert [tuple(r) for r in connected_components(df, "m", "g").select("component", "size").distinct().collect()
            ] == [(0, 1000)]


def test_no_edges_and_nulls(spark):
    df = spark.createDataFrame([(None, 1), (1, None), (2, None)], "m long, g long")
    assert sorted(map(tuple, connected_components(df, "m", "g").collect())) == [(1, 1, 1), (2, 2, 1)]
    assert connected_components(df.where("false"), "m", "g").count() == 0


def test_co_attendance_groups_match_union_find(spark, sf_small):
    tables = Tables.load(spark, sf_small)
    pairs = [(r["student_id"], r["session_id"])
             for r in tables.session_students.select("student_id", "session_id").collect()]
    got = {r["student_id"]: (r["group_id"], r["group_size"])
           for r in co_attendance_groups(tables).collect()}
    assert got == _union_find(pairs)


def _brute_runs(seq):
    longest = cur = 0
    for flag in seq:
        cur = cur + 1 if flag else 0
        longest = max(longest, cur)
    return len(seq), longest, cur


def test_runs_match_a_sequential_scan(spark):
    # made-up marks: one busy key spread over many partitions, null flags, short keys
    rows = []
    start = dt.datetime(2025, 1, 1, 9, 0)
    pattern = [True, True, False, True, True, True, None, True, False, False, True, True]
    for i in range(600):
        rows.append((1, start + dt.timedelta(hours=i), i, pattern[i % len(pattern)]))
    rows += [(2, start, 1, True), (2, start, 2, True), (3, start, 5, False), (4, start, 9, None),
             (5, start + dt.timedelta(days=1), 1, True), (5, start, 2, False)]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, id long, absent boolean")
    got = {r["k"]: (r["rows"], r["longest_run"], r["trailing_run"])
           for r in longest_runs(df, "k", ["ts", "id"], F.col("absent"), partitions=7).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        seq = [bool(r[3]) for r in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))]
        expected[k] = _brute_runs(seq)
    assert got == expected
