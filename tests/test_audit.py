"""Run-log folds, numbering, as-of retry matching and exact percentiles against brute force."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from gridwell.operators import audit as A
from gridwell.operators.sequence import running_total
from gridwell.plans.runs import exact_percentiles
from gridwell.schemas import RUN_EVENT

T0 = dt.datetime(2026, 1, 1)


def ev(run, seq, minute, source="crude_oil", status=None, loaded=0, message=None):
    status = status or ("running" if seq == 0 else "success")
    at = T0 + dt.timedelta(minutes=minute)
    return (run, seq, at, source, status, 0, loaded, 0, Decimal("0.0000"), message, at)


def test_current_runs_fold(spark):
    events = [
        ev("a", 0, 0), ev("a", 1, 5, loaded=7), ev("a", 1, 5, loaded=7),
        ev("b", 0, 1),
        ev("c", 0, 10), ev("c", 1, 9, status="failed", message="boom"),
        ev("d", 1, 3),
    ]
    runs = {r["run_id"]: r for r in A.current_runs(spark.createDataFrame(events, RUN_EVENT)).collect()}
    assert runs["a"]["status"] == "success" and runs["a"]["rows_loaded"] == 7
    assert runs["b"]["status"] == "running" and runs["b"]["finished_at"] is None and runs["b"]["error_rate"] == Decimal("0")
    assert runs["c"]["finished_at"] < runs["c"]["started_at"] and runs["c"]["error_message"] == "boom"
    assert runs["d"]["started_at"] is None and runs["d"]["status"] == "success"


def test_running_total_matches_cumulative_sum(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), rng.randrange(5000), rng.randrange(1, 9)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, pos long, v long").withColumn("blk", F.floor(F.col("pos") / 64))
    got = running_total(df, ["g"], ["blk"], ["pos", "v"], F.col("v"), "cum").collect()
    for g in "abc":
        mine = sorted((r["pos"], r["v"], r["cum"]) for r in got if r["g"] == g)
        total = 0
        for _, v, cum in mine:
            total += v
            assert cum == total


def brute_retries(runs, horizon=600):
    out = {}
    for f in runs:
        if f["status"] != "failed" or f["finished_at"] is None:
            continue
        cands = [
            r for r in runs
            if r["source_name"] == f["source_name"] and r["run_id"] != f["run_id"] and r["started_at"] is not None
            and f["finished_at"] <= r["started_at"] <= f["finished_at"] + dt.timedelta(seconds=horizon)
        ]
        if cands:
            best = min(cands, key=lambda r: (r["started_at"], r["run_id"]))
            out[f["run_id"]] = (best["run_id"], (best["started_at"] - f["finished_at"]).total_seconds())
    return out


def test_retry_pairs_match_brute_force(spark):
    rng = random.Random(3)
    events = []
    for i in range(400):
        run = f"r{i:03d}"
        start = rng.randrange(0, 3000)
        source = rng.choice(["crude_oil", "natural_gas"])
        events.append(ev(run, 0, start, source))
        if rng.random() < 0.9:
            status = rng.choice(["failed", "failed", "success"])
            end = start + rng.choice([-3, 0, 1, 2, 5, 12])
            events.append(ev(run, 1, end, source, status=status))
    runs_df = A.current_runs(spark.createDataFrame(events, RUN_EVENT))
    runs = runs_df.collect()
    got = {r["failed_run_id"]: (r["retry_run_id"], r["gap_s"]) for r in A.retry_pairs(runs_df).collect()}
    assert got == brute_retries(runs)


def test_exact_percentiles_match_definition(spark):
    rng = random.Random(5)
    values = [(rng.choice("xy"), rng.choice([rng.uniform(-5, 500), 3.0, 7.25])) for _ in range(2000)]
    df = spark.createDataFrame(values, "g string, d double")
    got = {r["g"]: (r["p50"], r["p95"]) for r in exact_percentiles(df, ["g"], "d", {"p50": 50, "p95": 95}).collect()}
    for g in "xy":
        xs = sorted(v for gg, v in values if gg == g)
        n = len(xs)

        def pct(p):
            return next(x for x in xs if sum(1 for y in xs if y <= x) * 100 >= p * n)

        assert got[g] == (pct(50), pct(95))


def test_purge_keeps_unknown_and_null_run_issues(spark):
    events = spark.createDataFrame([ev("a", 0, 0), ev("a", 1, 1, status="failed"), ev("b", 0, 0), ev("b", 1, 2)], RUN_EVENT)
    issues = spark.createDataFrame(
        [(1, "a", "s", "1", "t", "{}", T0), (2, "b", "s", "1", "t", "{}", T0), (3, None, "s", "1", "t", "{}", T0), (4, "zz", "s", "1", "t", "{}", T0)],
        "issue_id long, pipeline_run_id string, source_name string, row_identifier string, issue_type string, issue_detail string, created_at timestamp_ntz",
    )
    kept_events, kept_issues = A.purge(events, issues)
    assert sorted(r["run_id"] for r in kept_events.collect()) == ["b", "b"]
    assert sorted(r["issue_id"] for r in kept_issues.collect()) == [2, 3, 4]
    assert A.orphan_issues(issues, events).select("issue_id").collect()[0][0] == 4


def test_number_by_position_matches_sort_across_levels(spark):
    from gridwell.operators.sequence import number_by_position

    rng = random.Random(11)
    rows = [(rng.choice("ab"), rng.randrange(0, 1 << 13), rng.randrange(3)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "g string, pos long, k long")
    got = number_by_position(df, ["g"], "pos", ["k"], "n", bits=3).collect()
    for g in "ab":
        mine = sorted((r["pos"], r["k"], r["n"]) for r in got if r["g"] == g)
        assert [n for _, _, n in mine] == list(range(len(mine)))
        assert all(a[:2] <= b[:2] for a, b in zip(mine, mine[1:]))


def test_number_in_order_matches_sort(spark):
    from gridwell.operators.sequence import number_in_order

    rng = random.Random(13)
    rows = [(rng.choice("xy"), f"book{rng.randrange(60):02d}", rng.randrange(0, 500), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, wb string, pos long, tie long")
    got = number_in_order(df, ["g"], "wb", "pos", ["tie"], "n", start=1).collect()
    for g in "xy":
        mine = sorted((r["wb"], r["pos"], r["tie"], r["n"]) for r in got if r["g"] == g)
        assert [n for *_, n in mine] == list(range(1, len(mine) + 1))


def test_numbering_broadcasts_nothing(spark):
    from gridwell.operators.sequence import number_in_order

    df = spark.createDataFrame([("x", f"book{i % 5}", i) for i in range(50)], "g string, wb string, pos long")
    numbered = number_in_order(df, ["g"], "wb", "pos", [], "n")
    assert sorted(r["n"] for r in numbered.collect()) == list(range(50))
    assert "Broadcast" not in numbered._jdf.queryExecution().executedPlan().toString()
