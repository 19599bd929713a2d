"""Operators on small rows built here, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.columns import utc_day, utc_instant
from ledgerlake.functions.keys import max_before, number_in_order
from ledgerlake.operators.asof import point_in_time_join
from ledgerlake.operators.components import connected_components, star_edges
from ledgerlake.operators.constraints import missing_parent, missing_required, shared_values
from ledgerlake.operators.dedupe import first_occurrence, insert_if_absent, repeats_of_first
from ledgerlake.operators.scd2 import apply_changes, build_history, open_versions, versions_as_of


def t(hours: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(hours=hours)


# ----------------------------------------------------------------- dedupe

def test_first_occurrence_keeps_earliest_and_all_null_rows(spark):
    rows = [(1, "a", "x"), (2, "a", "x"), (3, "a", None), (4, "a", None), (5, "b", "x"), (6, "a", "x"),
            (7, None, None), (8, None, None)]
    df = spark.createDataFrame(rows, "line long, k1 string, k2 string")
    result = first_occurrence(df, ["k1", "k2"], "line")
    assert sorted(r.line for r in result.kept.collect()) == [1, 3, 4, 5, 7, 8]
    assert result.repeat_count().first().repeats == 2


def test_first_occurrence_matches_brute_force_on_random_rows(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([1, 2, None]), rng.random()) for i in range(400)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "line long, k1 string, k2 long, payload double")
    expected = {}
    for line, k1, k2, payload in sorted(rows):
        if k1 is None or k2 is None or (k1, k2) not in expected:
            expected[(k1, k2) if k1 is not None and k2 is not None else ("solo", line)] = (line, k1, k2, payload)
    got = {tuple(r) for r in first_occurrence(df, ["k1", "k2"], "line").kept.collect()}
    assert got == set(expected.values())


def test_repeats_report_points_at_first(spark):
    df = spark.createDataFrame([(1, "p", 5), (2, "p", 5), (3, "p", None), (4, "p", None), (5, "p", 5)],
                               "seq long, k string, amount long")
    got = sorted((r.seq, r.first) for r in repeats_of_first(df, ["k", "amount"], "seq").collect())
    assert got == [(2, 1), (5, 1)]


def test_insert_if_absent_twice_adds_nothing(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    batch = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id long, v string")
    fresh = insert_if_absent(target, batch, "id", ["v"])
    assert sorted(r.id for r in fresh.collect()) == [3, 4]
    again = insert_if_absent(target.unionByName(fresh), batch, "id", ["v"])
    assert again.count() == 0


# ------------------------------------------------------------ constraints

def test_constraint_checks(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "line long, parent long")
    parent = spark.createDataFrame([(10,), (10,)], "id long")
    assert [r.line for r in missing_parent(child, "parent", parent, "id").collect()] == [3]
    req = missing_required(spark.createDataFrame([(1, None, "x"), (2, "", None)], "line long, a string, b string"),
                           ["a", "b"], "line", "t")
    assert sorted(tuple(r) for r in req.collect()) == [("t", 1, "a"), ("t", 2, "b")]
    tokens = spark.createDataFrame([(1, "t1"), (2, "t1"), (3, None), (4, None), (5, "t2")], "line long, tok string")
    assert [tuple(r) for r in shared_values(tokens, "tok", "line").collect()] == [("t1", 2, 1)]


# ------------------------------------------------------------ as-of join

def _dim(spark):
    # Made-up versions: customer 7 moves once, customer 4 moves away and back.
    rows = [(31, 7, "Oslo", t(1), t(8)), (38, 7, "Lima", t(8), None), (32, 4, "Quito", t(2), t(5)),
            (35, 4, "Turin", t(5), t(9)), (39, 4, "Quito", t(9), None)]
    return spark.createDataFrame(rows, "id long, customer_id long, city string, valid_start_date timestamp, "
                                       "valid_end_date timestamp")


def test_point_in_time_join_half_open_and_closed(spark):
    facts = spark.createDataFrame([(1, 7, t(8)), (2, 7, t(0)), (3, 4, t(4)), (4, 4, t(9)), (5, 4, t(20)),
                                   (6, 5, t(3)), (7, 7, None)],
                                  "order_id long, customer_id long, order_date timestamp")
    as_of = F.lit(t(15))
    half = point_in_time_join(facts, _dim(spark), "customer_id", "order_date", as_of, {"city": "city"})
    assert sorted((r.order_id, r.city) for r in half.collect()) == [(1, "Lima"), (3, "Quito"), (4, "Quito")]
    closed = point_in_time_join(facts, _dim(spark), "customer_id", "order_date", as_of, {"city": "city"},
                                bounds="closed")
    assert sorted((r.order_id, r.city) for r in closed.collect()) == [
        (1, "Lima"), (1, "Oslo"), (3, "Quito"), (4, "Quito"), (4, "Turin")]


def test_point_in_time_join_plan_has_no_nested_loop(spark):
    facts = spark.createDataFrame([(1, 1, t(5))], "order_id long, customer_id long, order_date timestamp")
    joined = point_in_time_join(facts, _dim(spark), "customer_id", "order_date", F.lit(t(15)), {"city": "city"})
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


# ------------------------------------------------------------------ SCD2

def _changes(spark, rows):
    return spark.createDataFrame(rows, "change_id long, customer_id long, name string, email string, city string, "
                                       "changed_at timestamp")


def test_build_history_matches_brute_force_on_random_changes(spark):
    rng = random.Random(11)
    rows = [(i, rng.randrange(6), rng.choice("pq"), rng.choice(["", None]), rng.choice(["u", "v", None]),
             t(rng.randrange(40))) for i in range(150)]
    rows += rng.sample(rows, 9)  # copies
    expected = []
    for customer in range(6):
        winners = {r[5]: r for r in sorted(set(rows), key=lambda r: r[0]) if r[1] == customer}
        states = [winners[at] for at in sorted(winners)]
        starts = [r for i, r in enumerate(states) if not i or states[i - 1][2:5] != r[2:5]]
        expected += [(*r, end[5] if end else None) for r, end in zip(starts, [*starts[1:], None])]
    dim = build_history(_changes(spark, rows), "customer_id", ["name", "email", "city"])
    assert Counter(map(tuple, dim.collect())) == Counter(expected)
    assert open_versions(dim).count() == 6
    assert Counter((r.customer_id, r.city) for r in versions_as_of(dim, F.lit(t(20))).collect()) == Counter(
        (e[1], e[4]) for e in expected if e[5] <= t(20) and (e[6] is None or e[6] > t(20)))


def test_apply_changes_continues_history_and_rejects_contradictions(spark):
    # Made-up changes: customer 40 has two versions, 41 has one, 42 is new to the dimension.
    early = [(11, 40, "Ruta", None, "Kaunas", t(10)), (12, 41, "Ilmar", "i@example.com", "Tartu", t(12)),
             (13, 40, "Ruta", None, "Riga", t(14))]
    later = [(21, 41, "Ilmar", "i@example.com", "Narva", t(13)), (22, 41, "Ilmar", "i@example.com", "Narva", t(18)),
             (23, 40, "Ruta", None, "Kaunas", t(11)),  # late but agrees with history: ignored
             (24, 40, "Ruta", None, "Riga", t(9)),  # before the first version: rejected
             (25, 40, "Ruta", None, "Liepaja", t(13)),  # late and contradicts: rejected
             (26, 42, "Maret", "", "Tallinn", t(2))]
    dim = build_history(_changes(spark, early), "customer_id", ["name", "email", "city"])
    update = apply_changes(dim, _changes(spark, later), "customer_id", ["name", "email", "city"])
    got = sorted((r.id, r.customer_id, r.city, r.valid_start_date, r.valid_end_date) for r in update.dimension.collect())
    assert got == [(11, 40, "Kaunas", t(10), t(14)), (12, 41, "Tartu", t(12), t(13)), (13, 40, "Riga", t(14), None),
                   (21, 41, "Narva", t(13), None), (26, 42, "Tallinn", t(2), None)]
    assert sorted((r.change_id, r.reason) for r in update.rejected.collect()) == [
        (24, "before_first_version"), (25, "contradicts_history")]


# ------------------------------------------------------------------ keys

def test_number_in_order_is_dense_and_ordered(spark):
    rng = random.Random(3)
    values = rng.sample(range(10**12), 5000) + [2**62, -5]
    df = spark.createDataFrame([(v,) for v in values], "seq long").repartition(7)
    numbered = number_in_order(df, "seq", "key", start=11, ranges=13)
    got = sorted((r.seq, r.key) for r in numbered.collect())
    assert [k for _, k in got] == list(range(11, 11 + len(values)))


def test_more_rows_get_more_tasks(spark):
    """Tasks of a numbering and of a skip of repeats follow the data's size, not the number of shuffle partitions."""
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    old = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        rows = spark.range(200_000).select(F.col("id").alias("seq"), F.xxhash64("id").alias("k"))
        most = int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert first_occurrence(rows, ["k"], "seq").kept.checkpoint().rdd.getNumPartitions() > 2 * most
        numbered = number_in_order(rows, "seq", "key").checkpoint()
        assert numbered.rdd.getNumPartitions() > 2 * most
        assert numbered.filter(F.col("key") != F.col("seq") + 1).isEmpty() and numbered.count() == 200_000
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_max_before_matches_running_max(spark):
    rng = random.Random(5)
    rows = [(i * 3, rng.randint(0, 1000) if i % 10 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = {r.seq: r.prior for r in max_before(df, "seq", "v", "prior", ranges=9).collect()}
    best = None
    for seq, v in rows:
        assert got[seq] == best
        if v is not None:
            best = v if best is None else max(best, v)


# ------------------------------------------------------------ components

def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    # Made-up contact values for the test.
    people = [(i, rng.choice(["e1", "e2", "e3", None, ""] + [f"u{i}"]), rng.choice(["p1", "p2", None] + [f"q{i}"]))
              for i in range(1, 300)]
    df = spark.createDataFrame(people, "id long, email string, phone string")
    edges = [star_edges(df.filter(F.col(c) != ""), "id", c) for c in ("email", "phone")]
    labels = {r.id: r.component for r in connected_components(df, "id", edges).collect()}
    parent = {i: i for i, _, _ in people}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for col in (1, 2):
        first = {}
        for row in people:
            value = row[col]
            if value in (None, ""):
                continue
            if value in first:
                a, b = find(row[0]), find(first[value])
                parent[max(a, b)] = min(a, b)
            else:
                first[value] = row[0]
    roots = {}
    for i, _, _ in people:
        roots.setdefault(find(i), []).append(i)
    expected = {i: min(members) for members in roots.values() for i in members}
    assert labels == expected


# ------------------------------------------------------------------ time

def test_utc_helpers(spark):
    row = spark.range(1).select(utc_instant("2026-01-01 00:00:00").alias("ts")).first()
    assert row.ts == dt.datetime(2026, 1, 1)
    day = spark.createDataFrame([(dt.datetime(2025, 3, 1, 23, 59),)], "ts timestamp").select(utc_day("ts")).first()[0]
    assert day == dt.date(2025, 3, 1)
    assert Decimal("1.10") == Decimal("1.1")


# ------------------------------------------------------- hot-key splitting

def _hot_key_rows(n=3000):
    rng = random.Random(13)
    rows = []
    for i in range(n):
        key = 1 if i % 3 == 0 else rng.randint(2, 60)  # key 1 holds a third of the rows
        rows.append((key, i * 7 + rng.randint(0, 6), rng.choice(["a", "b", None]), rng.randint(0, 10**6)))
    return rows


def test_neighbours_split_matches_window(spark):
    from ledgerlake.operators.sequence import with_neighbours

    rows = _hot_key_rows()
    df = spark.createDataFrame(rows, "k long, t long, v string, x long")
    plain = with_neighbours(df, "k", "t", ["t", "v"])
    split = with_neighbours(df, "k", "t", ["t", "v"], max_group_rows=0, segments=7)
    cols = ["k", "t", "_prev_t", "_prev_v", "_next_t", "_next_v"]
    assert sorted(map(tuple, plain.select(cols).collect()), key=lambda r: (r[0], r[1])) == \
        sorted(map(tuple, split.select(cols).collect()), key=lambda r: (r[0], r[1]))


def test_prior_max_split_matches_brute_force(spark):
    from ledgerlake.operators.sequence import prior_max

    rows = _hot_key_rows()
    df = spark.createDataFrame(rows, "k long, t long, v string, x long")
    got = {(r.k, r.t): r.m for r in prior_max(df, "k", "t", "x", "m", max_group_rows=0, segments=9).collect()}
    best = {}
    for k, t_, _, x in sorted(rows, key=lambda r: (r[0], r[1])):
        assert got[(k, t_)] == best.get(k)
        best[k] = x if k not in best else max(best[k], x)


def test_history_build_same_when_split(spark, odd):
    from ledgerlake.operators import sequence
    from ledgerlake.plans.warehouse import customer_dimension
    from ledgerlake.sources.inputs import read_input

    changes = read_input(spark, odd, "customer_changes")
    plain = sorted(map(tuple, customer_dimension(changes).collect()), key=lambda r: r[0])
    saved = sequence.MAX_GROUP_ROWS
    sequence.MAX_GROUP_ROWS = 0
    try:
        split = sorted(map(tuple, customer_dimension(changes).collect()), key=lambda r: r[0])
    finally:
        sequence.MAX_GROUP_ROWS = saved
    assert plain == split


def test_merged_as_of_join_matches_paired_join(spark):
    rng = random.Random(21)
    versions, facts = [], []
    for k in range(1, 8):
        starts = sorted(rng.sample(range(0, 500), 40 if k == 1 else 3))
        for i, s in enumerate(starts):
            end = starts[i + 1] if i + 1 < len(starts) else None
            versions.append((k, t(s), t(end) if end is not None else None, f"c{k}-{i}" if i % 5 else None))
        for j in range(300 if k == 1 else 20):
            facts.append((len(facts), k, t(rng.choice(starts + [rng.randint(0, 520)]))))
    facts.append((len(facts), 3, None))
    facts.append((len(facts), 99, t(5)))
    vdf = spark.createDataFrame(versions, "customer_id long, valid_start_date timestamp, valid_end_date timestamp, "
                                          "city string")
    fdf = spark.createDataFrame(facts, "order_id long, customer_id long, order_date timestamp")
    for bounds in ("half_open", "closed"):
        for how in ("inner", "left"):
            args = (fdf, vdf, "customer_id", "order_date", F.lit(t(480)), {"city": "city"}, bounds, how)
            paired = point_in_time_join(*args, max_versions=10**6)
            merged = point_in_time_join(*args, max_versions=0)
            assert merged.columns == paired.columns
            assert sorted(map(tuple, merged.collect()), key=_order_city) == \
                sorted(map(tuple, paired.collect()), key=_order_city)


def _order_city(row):
    return row[0], str(row[3])


def test_fill_forward_split_matches_window(spark):
    from ledgerlake.operators.sequence import fill_forward

    rows = [(k, t_, v if i % 4 == 0 else None) for i, (k, t_, v, _) in enumerate(_hot_key_rows())]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    plain = fill_forward(df, "k", ["t"], "v", "f")
    split = fill_forward(df, "k", ["t"], "v", "f", max_group_rows=0, segments=11)
    assert sorted(map(tuple, plain.collect()), key=lambda r: (r[0], r[1])) == \
        sorted(map(tuple, split.collect()), key=lambda r: (r[0], r[1]))
