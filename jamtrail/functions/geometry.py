"""Polyline helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamtrail.functions.json import as_double


def line_endpoints(line: Column, names=("x1", "y1", "x2", "y2")) -> list[Column]:
    """First and last point of a polyline as four double columns.

    A one-point line repeats its point; a null or empty line gives nulls.
    ``try_element_at`` avoids the out-of-range error of ``element_at``.
    Points may be typed or text; text coordinates are cast leniently.
    """
    first = F.try_element_at(line, F.lit(1))
    last = F.try_element_at(line, F.lit(-1))
    x1, y1, x2, y2 = names
    return [as_double(first["x"]).alias(x1), as_double(first["y"]).alias(y1),
            as_double(last["x"]).alias(x2), as_double(last["y"]).alias(y2)]
