"""Flatten feed snapshots into jam observations.

Each valid line is one snapshot.  Parsing uses a narrow read schema (only the
fields any job needs, scalars as text), so the JSON parser skips alerts,
segments and other bulky values instead of materialising them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jamtrail.functions.geometry import line_endpoints
from jamtrail.functions.json import as_double, as_identifier, as_long, as_text
from jamtrail.functions.time import parse_snapshot_time
from jamtrail.operators.raw_documents import with_source_texts
from jamtrail.schemas import CHECKED_TEXTS, DOCUMENT_SCHEMA, JAM_ATTRIBUTE_TYPES, OBSERVATION_COLUMNS, POINT_TEXT, TIME_KEY

# Jam keys that the feed documents; any may be absent from an archive.
DOCUMENTED_JAM_KEYS = frozenset(DOCUMENT_SCHEMA["jams"].dataType.elementType.names) | frozenset(JAM_ATTRIBUTE_TYPES)

_NAN = {"allowNonNumericNumbers": "true"}

#: Column of the source texts of fields that have no documented type.
SOURCE_TEXTS = "_source_texts"


def jam_schema(names: Iterable[str]) -> T.StructType:
    """The read schema of one jam: the named fields and the polyline."""
    kinds = {n: T.VariantType() if n in CHECKED_TEXTS else T.StringType() for n in names}
    kinds["line"] = T.ArrayType(POINT_TEXT)
    return T.StructType([T.StructField(n, kind) for n, kind in kinds.items()])


def typed_jam_field(jam, name: str):
    """A jam field cast to its documented type."""
    value = jam.getField(name)
    if name in CHECKED_TEXTS:
        return as_identifier(value) if name == "uuid" else as_text(value)
    return as_double(value) if isinstance(JAM_ATTRIBUTE_TYPES[name], T.DoubleType) else as_long(value)


def parse_snapshots(lines: DataFrame, names: Iterable[str] = ("uuid",)) -> DataFrame:
    """One row per line: path, line_no, tiempo_text, tiempo, jams (with the named fields), and ``SOURCE_TEXTS`` if it is there."""
    further = [c for c in lines.columns if c == SOURCE_TEXTS]
    jam = jam_schema(names)
    schema = T.StructType([T.StructField(TIME_KEY, T.StringType()), T.StructField("jams", T.ArrayType(jam))])
    # One element that isn't an object makes the parser give up the whole
    # array; such arrays are read element by element.
    elements = F.from_json("text", "struct<jams:array<variant>>", _NAN)["jams"]
    loose = F.transform(elements, lambda e: F.from_json(F.to_json(e), jam, _NAN))
    snapshot = F.transform(F.array(F.from_json("text", schema, _NAN)),
                           lambda s: F.struct(s[TIME_KEY].alias("tiempo_text"), F.coalesce(s["jams"], loose).alias("jams")))
    # The optimizer moves no filter below a generator, so each line is parsed once.
    parsed = lines.select("path", "line_no", *further, F.explode_outer(snapshot).alias("_snapshot"))
    snap = F.col("_snapshot")
    return parsed.select("path", "line_no", snap["tiempo_text"].alias("tiempo_text"),
                         parse_snapshot_time(snap["tiempo_text"]).alias("tiempo"), snap["jams"].alias("jams"), *further)


def snapshot_uuids(snapshots: DataFrame) -> DataFrame:
    """path, line_no, tiempo and the uuids of each snapshot's jams."""
    return snapshots.select("path", "line_no", "tiempo",
                            F.transform("jams", lambda jam: typed_jam_field(jam, "uuid")).alias("uuids"))


def keys_in_use(lines: DataFrame, names: Iterable[str]) -> set[str]:
    """Those of the names that some jam of the lines has as a key."""
    names = list(names)

    def held_by_any(name: str):
        return F.bool_or(F.exists(SOURCE_TEXTS, lambda jam: F.map_contains_key(jam, name)))

    held = [held_by_any(name).alias(f"key{i}") for i, name in enumerate(names)]
    found = with_source_texts(lines, names, SOURCE_TEXTS).agg(*held).first()
    return {name for name, used in zip(names, found, strict=True) if used}


def snapshot_index(valid: DataFrame) -> DataFrame:
    """Every snapshot line with its time (raw and parsed) and its jam count."""
    snaps = parse_snapshots(valid)
    jam_count = F.when(F.col("jams").isNull(), F.lit(0)).otherwise(F.size("jams"))
    return snaps.select("path", "line_no", "tiempo", "tiempo_text",
                        jam_count.cast("bigint").alias("jam_count"))


def explode_jams(snapshots: DataFrame, outer: bool = False) -> DataFrame:
    """One row per jams element with its 0-based position ``jam_pos``.

    Empty or absent arrays give no row (or one null row when ``outer``).
    """
    # posexplode_outer plus a position filter rather than posexplode: the
    # latter makes the optimizer infer a size(jams) > 0 filter and push it
    # (and with it the JSON parse) below the projection.
    rows = snapshots.select("path", "line_no", "tiempo", *[c for c in snapshots.columns if c == SOURCE_TEXTS],
                            F.posexplode_outer("jams").alias("jam_pos", "jam"))
    if not outer:
        rows = rows.where(F.col("jam_pos").isNotNull())
    return rows.withColumn("jam_pos", F.col("jam_pos").cast("bigint"))


def observations(valid: DataFrame, attributes: Iterable[str] | None = None) -> DataFrame:
    """One row per jam per snapshot with typed attributes and line endpoints.

    ``attributes`` picks the jam fields (default: the documented observation
    columns); endpoints x1, y1, x2, y2 replace the polyline.  A field beyond
    the lifetime columns is its source text.
    """
    names = list(attributes) if attributes is not None else [
        c for c in OBSERVATION_COLUMNS
        if c not in ("path", "line_no", "jam_pos", "tiempo", "x1", "y1", "x2", "y2")]
    texts = [n for n in names if n not in JAM_ATTRIBUTE_TYPES]
    if texts:
        valid = with_source_texts(valid, texts, SOURCE_TEXTS)
    exploded = explode_jams(parse_snapshots(valid, [n for n in names if n not in texts]))
    jam = F.col("jam")
    cols = [(F.get(SOURCE_TEXTS, F.col("jam_pos").cast("int"))[name] if name in texts else typed_jam_field(jam, name)).alias(name) for name in names]
    return exploded.select("path", "line_no", "jam_pos", "tiempo", *cols, *line_endpoints(jam["line"]))


def jam_observations(valid: DataFrame) -> DataFrame:
    """The documented observation table, in its column order."""
    return observations(valid).select(*OBSERVATION_COLUMNS)
