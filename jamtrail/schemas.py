"""Column layouts, constants and read schemas of the jam feed.

The feed's JSON is loosely typed: numbers sometimes arrive quoted, ``NaN``
appears as a bare token and ``uuid`` is sometimes a bare integer.  Jam fields
are therefore read as text, or with their type where it matters, and the typed
columns are derived with lenient casts (see ``functions.json``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Snapshot envelope keys removed when a snapshot document is trimmed.
ENVELOPE_FIELDS = ("alerts", "endTimeMillis", "startTimeMillis", "startTime", "endTime", "users")

# Jam keys removed when a snapshot document is trimmed (noisy or unused).
JAM_NOISE_FIELDS = ("country", "segments", "id", "blockingAlertID", "blockExpiration",
                    "blockStartTime", "blockUpdate", "blockingAlertUuid", "blockDescription",
                    "causeAlert")

# Default attribute columns of the lifetime table, in output order.
DEFAULT_COLUMNS = ("city", "speedKMH", "uuid", "endNode", "speed", "severity", "level",
                   "length", "roadType", "delay", "updateMillis", "pubMillis")

# Columns the lifetime job always appends after the chosen attribute columns.
APPENDED_COLUMNS = ("tiempo_min", "tiempo_max", "x1", "y1", "x2", "y2")

# Cells equal to one of these texts count as missing in observation cleaning:
# the feed's own sentinel NONE plus the NA tokens of common CSV readers.
MISSING_TOKENS = ("NONE", "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                  "nan", "null")

# Files smaller than this many bytes hold junk and are skipped.
MIN_FILE_BYTES = 50

# Columns whose missing fraction reaches this value are dropped in cleaning.
SPARSE_THRESHOLD = 0.10

# Snapshot key holding the snapshot time; note the trailing space.
TIME_KEY = "tiempo "

# Model input features, in order, and the label.
MODEL_FEATURES = ("speed", "severity", "level", "length", "roadType", "delay", "tiempo_min",
                  "x1", "y1", "x2", "y2")
LABEL = "duracion"

# Jam texts that count as missing unless the feed sends them as text (uuid also as a number).
CHECKED_TEXTS = ("uuid", "city", "endNode")

# Typed attribute columns of a jam, as read from the feed.
JAM_ATTRIBUTE_TYPES = {
    "uuid": T.StringType(),
    "city": T.StringType(),
    "endNode": T.StringType(),
    "speed": T.DoubleType(),
    "speedKMH": T.DoubleType(),
    "severity": T.LongType(),
    "level": T.LongType(),
    "length": T.LongType(),
    "roadType": T.LongType(),
    "delay": T.LongType(),
    "updateMillis": T.LongType(),
    "pubMillis": T.LongType(),
}

POINT_TEXT = T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.StringType())])

LIFETIME_SCHEMA = T.StructType(
    [T.StructField(name, JAM_ATTRIBUTE_TYPES[name]) for name in DEFAULT_COLUMNS]
    + [T.StructField("tiempo_min", T.TimestampNTZType()),
       T.StructField("tiempo_max", T.TimestampNTZType())]
    + [T.StructField(name, T.DoubleType()) for name in ("x1", "y1", "x2", "y2")]
)

LIFETIME_COLUMNS = tuple(f.name for f in LIFETIME_SCHEMA.fields)

OBSERVATION_COLUMNS = ("path", "line_no", "jam_pos", "tiempo", "uuid", "city", "endNode", "speed",
                       "speedKMH", "severity", "level", "length", "roadType", "delay",
                       "updateMillis", "pubMillis", "x1", "y1", "x2", "y2")

_OBSERVATION_TYPES = {**{f.name: f.dataType for f in LIFETIME_SCHEMA.fields}, "path": T.StringType(), "line_no": T.LongType(),
                      "jam_pos": T.LongType(), "tiempo": T.TimestampNTZType()}
OBSERVATION_SCHEMA = T.StructType([T.StructField(name, _OBSERVATION_TYPES[name]) for name in OBSERVATION_COLUMNS])

FEED_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_ts", T.TimestampNTZType()),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])


def lifetime_output_columns(columns=DEFAULT_COLUMNS) -> list[str]:
    """Requested attribute columns followed by the six appended ones."""
    return list(columns) + list(APPENDED_COLUMNS)

# One snapshot document of the one-document tree, as stored: envelope fields
# and the jams with every documented key, in the feed's key order.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("alerts", T.ArrayType(T.StringType())),
    T.StructField("endTimeMillis", T.LongType()),
    T.StructField("startTimeMillis", T.LongType()),
    T.StructField("startTime", T.StringType()),
    T.StructField("endTime", T.StringType()),
    T.StructField("users", T.ArrayType(T.StringType())),
    T.StructField("jams", T.ArrayType(T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("level", T.LongType()),
        T.StructField("line", T.ArrayType(T.StructType([T.StructField("x", T.DoubleType()),
                                                       T.StructField("y", T.DoubleType())]))),
        T.StructField("speedKMH", T.DoubleType()),
        T.StructField("length", T.LongType()),
        T.StructField("turnType", T.StringType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("endNode", T.StringType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("segments", T.ArrayType(T.StructType([
            T.StructField("fromNode", T.LongType()), T.StructField("ID", T.LongType()),
            T.StructField("toNode", T.LongType()), T.StructField("isForward", T.BooleanType())]))),
        T.StructField("roadType", T.LongType()),
        T.StructField("delay", T.LongType()),
        T.StructField("street", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("severity", T.LongType()),
        T.StructField("pubMillis", T.LongType()),
        T.StructField("updateMillis", T.LongType()),
        T.StructField("blockingAlertUuid", T.StringType()),
        T.StructField("blockingAlertID", T.LongType()),
        T.StructField("blockExpiration", T.LongType()),
        T.StructField("blockStartTime", T.LongType()),
        T.StructField("blockUpdate", T.LongType()),
        T.StructField("blockDescription", T.StringType()),
        T.StructField("causeAlert", T.StructType([T.StructField("type", T.StringType()),
                                                  T.StructField("subtype", T.StringType()),
                                                  T.StructField("uuid", T.StringType())])),
    ]))),
])
