"""The CSV export that grows by days: repeats, order, stops and exact text."""

import datetime as dt
import json

import pytest

from compare import canonical
from jamtrail.plans.csv_export import export_new_days, sightings_export

# Made-up text that a careless CSV reader would change.
STREETS = ["", " Av. \"Juárez\", 5 ", "a\nb\r\nc", "NaN", "\\", None, "null", "'", "\r", "x,y\t"]


def archive(spark):
    """One file per day for three days, one of them malformed on a day of its own, and its lines."""
    def line(jams, day):
        return json.dumps({"tiempo ": f"2024-01-0{day} 10:00:00.000001", "jams": jams})

    jams = [{"uuid": f"J{i}", "city": street, "speed": "NaN" if i % 2 else 1.5} for i, street in enumerate(STREETS)]
    lines = [("a.json", 1, line(jams, 1)), ("b.json", 1, line(jams[:3], 2)), ("b.json", 2, line([], 2)), ("c.json", 1, "{broken"), ("late.json", 1, line(jams[2:4], 1))]
    files = [("a.json", 1), ("b.json", 2), ("c.json", 3), ("late.json", 4)]
    return (spark.createDataFrame([(path, 100, dt.datetime(2024, 1, day, 23, 59)) for path, day in files], "path string, size_bytes long, modified_ts timestamp_ntz"),
            spark.createDataFrame(lines, "path string, line_no long, text string"))


def test_each_day_is_held_once(spark, tmp_dir):
    files, lines = archive(spark)
    export = sightings_export(spark, f"{tmp_dir}/export")
    assert export.read().count() == 0
    assert export_new_days(export, files, lines, dt.date(2024, 1, 2)) == ["2024-01-01"]
    assert [r.city for r in export.read().orderBy("jam_pos").collect()] == STREETS
    assert export_new_days(export, files, lines) == ["2024-01-02", "2024-01-03", "2024-01-04"]
    rows = canonical(export.read().collect())
    assert len(rows) == len(STREETS) + 5
    assert export_new_days(export, files, lines) == []
    assert canonical(export.read().collect()) == rows

    # In another order, and with a call that stops before its batch is logged.
    other = sightings_export(spark, f"{tmp_dir}/other")
    later = files.where("modified_ts > timestamp_ntz'2024-01-02 00:00:00'")
    export_new_days(other, later, lines)

    class Stop(Exception):
        pass

    def stop(*args):
        raise Stop

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spark, "createDataFrame", stop_at_log(spark.createDataFrame, stop))
        with pytest.raises(Stop):
            export_new_days(other, files, lines)
    assert {str(r.batch_day) for r in other.read().collect()} == {"2024-01-02", "2024-01-04"}
    assert export_new_days(other, files, lines) == ["2024-01-01"]
    assert canonical(other.read().collect()) == rows


def stop_at_log(create, stop):
    """``createDataFrame`` that fails where an entry of the log is about to be written."""
    def limited(data, schema=None, **more):
        return stop() if schema == "batch string, part string" and data else create(data, schema, **more)
    return limited
