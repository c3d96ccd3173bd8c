"""JSON text of a column whatever its type, without quoting text twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, MapType, StringType


def base64_text(col: Column) -> Column:
    """Base64 of binary without the line breaks some encoders insert."""
    return F.regexp_replace(F.base64(col), r"[\r\n]", "")


def as_json(df: DataFrame, name: str) -> Column:
    """JSON text of a column: text passes unchanged; structs and maps become JSON objects.

    Null fields of a struct are omitted (an all-null struct gives ``{}``);
    binary map values become base64 text; null stays null.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, MapType) and isinstance(dtype.valueType, BinaryType):
        return F.to_json(F.transform_values(c, lambda k, v: base64_text(v)))
    return F.to_json(c)


def first_json_path(text: Column, paths) -> Column:
    """The first non-null value among several JSON paths of a text column."""
    return F.coalesce(*[F.get_json_object(text, p) for p in paths])
