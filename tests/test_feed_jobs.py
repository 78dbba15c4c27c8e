"""The feed jobs against a plain-Python statement of their rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feed_model import lifetimes as model_lifetimes
from feed_model import observations as model_observations
from feed_model import same
from feed_model import valid_lines as model_valid_lines
from jamtrail.operators import lifetimes as lt
from jamtrail.operators import observations as ob
from jamtrail.operators import validity as va
from jamtrail.plans import feed
from jamtrail.plans.lifetime_jobs import ResumableLifetimeJob
from jamtrail.schemas import LIFETIME_COLUMNS
from jamtrail.sources.tables import feed_tables

SCALES = ["sf0.01", "odd"]


def load_model_input(spark, base):
    files, lines = feed_tables(spark, base)
    f = {r.path: r.size_bytes for r in files.collect()}
    ls = [(r.path, r.line_no, r.text) for r in lines.collect()]
    return f, ls


@pytest.mark.parametrize("scale", SCALES)
def test_lifetimes_match_model(spark, scale):
    base = data_dir(scale)
    f, ls = load_model_input(spark, base)
    expected = model_lifetimes(model_observations(model_valid_lines(f, ls)))
    got = {r.uuid: r.asDict() for r in feed.feed_lifetimes(spark, base).collect()}
    assert set(got) == set(expected)
    for u, row in got.items():
        exp = expected[u]
        for c in LIFETIME_COLUMNS:
            assert same(row[c], exp[c]), (u, c, row[c], exp[c])


@pytest.mark.parametrize("scale", SCALES)
def test_observations_match_model(spark, scale):
    base = data_dir(scale)
    f, ls = load_model_input(spark, base)
    expected = {(r["path"], r["line_no"], r["jam_pos"]): r
                for r in model_observations(model_valid_lines(f, ls))}
    got = feed.jam_observations(spark, base).collect()
    assert len(got) == len(expected)
    for r in got:
        exp = expected[(r.path, r.line_no, r.jam_pos)]
        for c, v in r.asDict().items():
            assert same(v, exp[c]), (c, v, exp[c])


def test_rejected_files_reasons(spark):
    base = data_dir("sf0.01")
    f, ls = load_model_input(spark, base)
    rows = {r.path: (r.size, r.reason) for r in feed.rejected_files(spark, base).collect()}
    kept = {p for p, _, _ in model_valid_lines(f, ls)}
    for p, size in f.items():
        if not p.endswith(".json"):
            assert p not in rows
        elif size < 50:
            assert rows[p] == (size, "too_small")
        elif p in rows:
            assert rows[p] == (size, "malformed") and p not in kept


def test_job_writes_csv_in_column_order(spark, tmp_dir):
    base = data_dir("sf0.001")
    out = feed.jam_lifetimes(spark, base)
    assert out.columns == list(LIFETIME_COLUMNS)
    assert out.count() == feed.feed_lifetimes(spark, base).count()


def test_unknown_column_fails_before_reading(spark, tmp_dir):
    files, lines = feed_tables(spark, data_dir("sf0.001"))
    from jamtrail.plans.lifetime_jobs import run_lifetime_job
    with pytest.raises(ValueError):
        run_lifetime_job(files, lines, ["**"], f"{tmp_dir}/out", columns=["uuid", "no_such_field"])


def test_resume_equals_one_pass(spark):
    base = data_dir("sf0.01")
    resumed = {r.uuid: r.asDict() for r in feed.jam_lifetimes_resume(spark, base).collect()}
    once = {r.uuid: r.asDict() for r in feed.feed_lifetimes(spark, base).collect()}
    assert resumed.keys() == once.keys()
    for u in once:
        for c in LIFETIME_COLUMNS:
            assert same(resumed[u][c], once[u][c]), (u, c)


def test_batches_are_path_ranges_that_reach_the_scan(spark, tmp_dir):
    files, lines = feed_tables(spark, data_dir("sf0.01"))
    total = files.agg(F.sum("size_bytes")).first()[0]
    remaining, ranges = ResumableLifetimeJob(spark, tmp_dir, ["**"], batch_bytes=total // 4).plan(files)
    assert 3 <= len(ranges) <= 5 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert remaining.where(F.col("path").between(ranges[0][0], ranges[-1][1])).count() == remaining.count()
    plan = lines.where(F.col("path").between(*ranges[0]))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(path," in plan and "LessThanOrEqual(path," in plan


def test_globs_overlap_and_unmatched(spark):
    files, lines = feed_tables(spark, data_dir("sf0.001"))
    a = lt.jam_lifetimes(va.valid_lines(files, lines, ["feed/**"])).collect()
    b = lt.jam_lifetimes(va.valid_lines(files, lines, ["feed/**", "feed/*/*/*/*.json", "nope/*"])).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))


def test_hand_made_lifetimes(spark):
    # Four made-up snapshots: A spans a gap, B is seen once, C has an empty line,
    # an empty snapshot adds nothing; a numeric uuid and a quoted speed parse.
    texts = [
        '{"tiempo ": "2024-01-01 08:00:00", "jams": [{"uuid": "A", "speed": 5.0, "line": [{"x": 1.0, "y": 2.0}, {"x": 3.0, "y": 4.0}, {"x": 5.0, "y": 6.0}]}, {"uuid": "B", "speed": 2.0, "endNode": "n2", "line": [{"x": 7.0, "y": 8.0}]}]}',
        '{"tiempo ": "2024-01-01T08:05:00", "jams": [{"uuid": "A", "speed": 1.0, "endNode": "n1", "line": [{"x": 9.0, "y": 9.0}]}, {"uuid": "C", "speed": "3.0", "endNode": "n3", "line": []}, {"uuid": 42, "speedKMH": NaN}]}',
        '{"tiempo ": "2024-01-01 08:10:00", "jams": []}',
        "",
        '{"tiempo ": "2024-01-01 08:30:00.250000", "jams": [{"uuid": "A", "speed": 0.5, "endNode": "n1", "line": [{"x": 9.0, "y": 9.0}]}]}',
    ]
    lines = spark.createDataFrame([("f/a.json", i + 1, t) for i, t in enumerate(texts)],
                                  "path string, line_no bigint, text string")
    files = spark.createDataFrame([("f/a.json", 1000)], "path string, size_bytes bigint")
    rows = {r.uuid: r for r in lt.jam_lifetimes(va.valid_lines(files, lines)).collect()}
    assert set(rows) == {"A", "B", "C", "42"}
    a = rows["A"]
    assert (a.speed, a.endNode, a.x1, a.y1, a.x2, a.y2) == (5.0, None, 1.0, 2.0, 5.0, 6.0)
    assert a.tiempo_min == dt.datetime(2024, 1, 1, 8, 0)
    assert a.tiempo_max == dt.datetime(2024, 1, 1, 8, 30, 0, 250000)
    assert (rows["B"].x1, rows["B"].x2) == (7.0, 7.0)
    assert rows["C"].speed == 3.0 and rows["C"].x1 is None
    assert rows["42"].speedKMH != rows["42"].speedKMH


def test_truncated_line_drops_whole_file(spark):
    # A made-up file: one good snapshot followed by a truncated one.
    texts = ['{"tiempo ": "2024-01-01 08:00:00", "jams": [{"uuid": "A"}]}', '{"tiempo ": "2024-01-01 08:05:00", "jams": [{"uu']
    lines = spark.createDataFrame([("f/b.json", i + 1, t) for i, t in enumerate(texts)],
                                  "path string, line_no bigint, text string")
    files = spark.createDataFrame([("f/b.json", 500), ("f/c.json", 49)], "path string, size_bytes bigint")
    assert va.valid_lines(files, lines).count() == 0
    rej = {r.path: r.reason for r in va.rejected_files(files, lines).collect()}
    assert rej == {"f/b.json": "malformed", "f/c.json": "too_small"}
    assert ob.snapshot_index(va.valid_lines(files, lines)).count() == 0


def test_duplicate_snapshots_match_model(spark):
    base = data_dir("sf0.01")
    f, ls = load_model_input(spark, base)
    valid = sorted(model_valid_lines(f, ls), key=lambda t: (t[0].encode(), t[1]))
    first_of, expected = {}, {}
    for p, n, t in valid:
        if t in first_of:
            expected[(p, n)] = first_of[t]
        else:
            first_of[t] = (p, n)
    got = {(r.path, r.line_no): (r.first_path, r.first_line_no)
           for r in feed.duplicate_snapshots(spark, base).collect()}
    assert got == expected and len(got) > 0


def test_jam_sessions_match_model(spark):
    base = data_dir("sf0.01")
    f, ls = load_model_input(spark, base)
    times = {}
    for r in model_observations(model_valid_lines(f, ls)):
        if r["uuid"] is not None and r["tiempo"] is not None:
            times.setdefault(r["uuid"], set()).add(r["tiempo"])
    expected = {}
    for u, ts in times.items():
        ts = sorted(ts)
        start, k = ts[0], 1
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 1800:
                expected[(u, k)] = (start, a)
                start, k = b, k + 1
        expected[(u, k)] = (start, ts[-1])
    got = {(r.uuid, r.session_no): (r.session_start, r.session_end)
           for r in feed.jam_sessions(spark, base).collect()}
    assert got == expected
    assert any(k > 1 for _, k in got)


def test_approximate_counts_within_bounds(spark):
    base = data_dir("sf0.01")
    obs = feed.feed_observations(spark, base).where("uuid is not null")
    exact_days = {r.day: r.n for r in obs.where("tiempo is not null").selectExpr("to_date(tiempo) AS day", "uuid")
                  .groupBy("day").agg(F.count_distinct("uuid").alias("n")).collect()}
    got = {r.day: r.jams_estimate for r in feed.approx_distinct_jams_per_day(spark, base).collect()}
    assert got.keys() == exact_days.keys()
    for d, n in exact_days.items():
        assert (got[d] == n) if n < 20 else abs(got[d] - n) <= 0.05 * n
    total = obs.select("uuid").distinct().count()
    est = feed.approx_distinct_jams_total(spark, base).first().jams_estimate
    assert est == total if total < 100 else abs(est - total) <= 0.02 * total


def test_duration_quantiles_rank_bound(spark):
    import math
    base = data_dir("sf0.01")
    d = feed.jam_durations(spark, base).join(feed.feed_lifetimes(spark, base).select("uuid", "city"), "uuid")
    groups = {}
    for r in d.where("duration_seconds is not null").collect():
        groups.setdefault(r.city, []).append(r.duration_seconds)
    rows = {r.city: r for r in feed.approx_duration_quantiles(spark, base).collect()}
    assert rows.keys() == groups.keys()
    for city, values in groups.items():
        values.sort()
        n = len(values)
        assert rows[city].jams == n
        for pct, got in ((50, rows[city].p50), (90, rows[city].p90), (99, rows[city].p99)):
            target = math.ceil(pct / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (city, pct)


def test_resume_after_a_stop_inside_a_commit(spark, tmp_dir):
    from jamtrail.plans.lifetime_jobs import ResumableLifetimeJob
    from jamtrail.sources.tables import feed_tables

    files, lines = feed_tables(spark, data_dir("sf0.001"))
    state = f"{tmp_dir}/resume-state"
    job = ResumableLifetimeJob(spark, state, ["feed/**"], batch_bytes=20_000)
    assert job.run(files, lines, max_batches=1) is False
    # A stop after a batch's partials were written but before its manifest
    # entry: the orphan partials are never read.
    remaining, ranges = job.plan(files)
    here = F.col("path").between(*ranges[0])
    orphan = lt.partial_lifetimes(lt.observations_for(va.valid_lines(remaining.where(here), lines.where(here))))
    orphan.write.parquet(f"{state}/partials/orphan-00000")
    committed_before = job.committed().count()
    assert ResumableLifetimeJob(spark, state, ["feed/**"], batch_bytes=20_000).run(files, lines) is True
    final = {r.uuid: r.asDict() for r in ResumableLifetimeJob(spark, state, ["feed/**"]).result().collect()}
    once = {r.uuid: r.asDict() for r in lt.jam_lifetimes(va.valid_lines(files, lines, ["feed/**"])).collect()}
    assert committed_before > 0 and final.keys() == once.keys()
    for u in once:
        for c in LIFETIME_COLUMNS:
            assert same(final[u][c], once[u][c])
