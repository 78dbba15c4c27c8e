"""What the corpus operators share: stored steps, groups of linked rows and free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from jamtrail.operators.components import connected_components
from jamtrail.session import stored

__all__ = ["connected_components", "extended", "free_name", "stored"]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def extended(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` and further fields."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])
