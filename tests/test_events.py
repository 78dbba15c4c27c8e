"""Congestion events against a comparison of all pairs of sightings."""

import datetime as dt
import math
import random

from jamtrail.operators.events import congestion_events
from jamtrail.operators.reports import with_session_numbers

T0 = dt.datetime(2024, 3, 1, 8, 0)
SIGHTINGS = "uuid string, tiempo timestamp_ntz, x1 double, y1 double, x2 double, y2 double"


def metres(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def expected(rows):
    """(uuid, session start) -> (event uuid, event start, event end, jams)."""
    sessions = {}
    for row in sorted(rows, key=lambda r: (r[0], r[1])):
        own = sessions.setdefault(row[0], [])
        if not own or (row[1] - own[-1][-1][1]).total_seconds() > 1800:
            own.append([])
        own[-1].append(row)
    runs = sorted((run for own in sessions.values() for run in own), key=lambda run: (run[0][1], run[0][0]))
    event = list(range(len(runs)))

    def ends(row):
        return [p for p in (row[2:4], row[4:6]) if all(v is not None and math.isfinite(v) for v in p)]

    changed = True
    links = [(a, b) for b in range(len(runs)) for a in range(b)
             if any(r[1] == s[1] and any(metres(p, q) <= 500 for p in ends(r) for q in ends(s)) for r in runs[a] for s in runs[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(event[a], event[b])
            changed |= event[a] != event[b]
            event[a] = event[b] = low
    out = {}
    for k, run in enumerate(runs):
        members = [r for j, r in enumerate(runs) if event[j] == event[k]]
        out[run[0][0], run[0][1]] = (run[-1][1], runs[event[k]][0][0], min(r[0][1] for r in members), max(r[-1][1] for r in members),
                                     len({r[0][0] for r in members}))
    return out


def found(spark, rows):
    return {(r.uuid, r.session_start): (r.session_end, r.event_uuid, r.event_start, r.event_end, r.event_jams)
            for r in congestion_events(spark.createDataFrame(rows, SIGHTINGS)).collect()}


def test_events_match_all_pairs(spark):
    chosen = random.Random(4)
    rows = []
    # Streets near the 180th meridian, at a high latitude and at the equator.
    for jam in range(60):
        x, y = chosen.choice([(179.999, 10.0), (-99.1, 64.0), (0.0, 0.0)])
        x, y = x + chosen.uniform(0, 0.03), y + chosen.uniform(0, 0.03)
        x -= 360 if x > 180 else 0
        for step in sorted(chosen.sample(range(12), 4)):
            rows.append((f"jam{jam:02}", T0 + dt.timedelta(minutes=15 * step), x, y, x + 0.001, y + 0.001))
    rows += [("null", T0, None, None, None, 1.0), ("nan", T0, float("nan"), 0.0, float("inf"), 0.0), ("same1", T0, 50.0, 50.0, 50.0, 50.0),
             ("same2", T0, 50.0, 50.0, None, None), ("later", T0 + dt.timedelta(minutes=5), 50.0, 50.0, 50.0, 50.0)]
    events = found(spark, rows)
    assert events == expected(rows)
    assert 10 < len({e[1:3] for e in events.values()}) < len(events)


def test_no_sightings_give_no_events(spark):
    assert found(spark, []) == {}


def test_sightings_never_pass_through_the_driver(spark):
    # A range looks small to the planner, like the files of a table that compresses well.
    seen = spark.range(40).selectExpr("cast(id % 4 as string) as uuid", "timestamp_ntz '2024-03-01 08:00:00' + make_dt_interval(0, 0, id) as tiempo")
    numbered = with_session_numbers(seen)
    assert {row.session_no for row in numbered.collect()} == {1}
    assert "Broadcast" not in numbered._jdf.queryExecution().executedPlan().toString()
