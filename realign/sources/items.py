"""Type-tagged item lines: decoding exported items and encoding catalog rows.

Exported key-value items tag every attribute with its type (``S`` text,
``N`` number text, ``BOOL``, ``NULL``, ``B`` base64, ``L`` list, ``M`` map).
Decoding parses each line once with ``from_json`` into a map of attribute
name to tagged JSON, then reads each attribute with JSON paths on the JVM;
only the nested ``data`` map goes through the payload UDF.  Encoding is
generated from the DataFrame schema, so every column type maps to its tag
without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DataType, DecimalType, DoubleType, FloatType, IntegerType,
    LongType, MapType, ShortType, ByteType, StringType, StructField, StructType,
)

from realign.functions.json_cols import base64_text
from realign.functions.payload_udfs import payload_rule
from realign.sources.tables import LISTING_ROWS

_ITEM = "struct<Item:map<string,string>>"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with their parsed ``Item`` attribute map (null when unreadable)."""
    return lines.withColumn("_item", F.from_json("line", _ITEM)["Item"])


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not JSON objects holding an ``Item`` object, with the reason."""
    return parse_lines(lines).where(F.col("_item").isNull()).select(
        "export_file", "line", F.lit("not a JSON item").alias("reason"))


def _attr(name: str) -> Column:
    return F.col("_item")[name]


def _text(name: str) -> Column:
    return F.get_json_object(_attr(name), "$.S")


def _json_string(text: Column) -> Column:
    """JSON string literal of text (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.struct(text.alias("v"))), r'^\{"v":(.*)\}$', 1)


def decode_items(lines: DataFrame) -> DataFrame:
    """Plain typed rows of the readable item lines (repeated lines give repeated rows)."""
    p = parse_lines(lines).where(F.col("_item").isNotNull())
    n_size = F.get_json_object(_attr("size"), "$.N")
    s_size = F.get_json_object(_attr("size"), "$.S")
    hashes = F.from_json(F.get_json_object(_attr("hashes"), "$.M"), "map<string,struct<B:string>>")
    web_ids = F.from_json(F.get_json_object(_attr("web_ids"), "$.L"), "array<struct<S:string>>")
    return p.select(
        _text("listing_id").alias("listing_id"), _text("segment").alias("segment"),
        _text("client_id").alias("client_id"), _text("created_at").alias("created_at"),
        _text("updated_at").alias("updated_at"), _text("published_at").alias("published_at"),
        F.get_json_object(_attr("version"), "$.N").try_cast("bigint").alias("version"),
        F.transform(web_ids, lambda e: e["S"]).alias("web_ids"),
        F.transform_values(hashes, lambda k, v: F.regexp_replace(v["B"], r"[\r\n]", "")).alias("hashes"),
        F.get_json_object(_attr("quality_score"), "$.N").alias("quality_score"),
        F.coalesce(n_size, F.when(s_size.isNotNull(), _json_string(s_size))).alias("size"),
        payload_rule("decode_items", _attr("data")).alias("data"),
        "export_file")


def tagged_type(dtype: DataType) -> StructType:
    """Schema of the tagged JSON of a value; numbers are read as their text."""
    if isinstance(dtype, ArrayType):
        tags = {"L": ArrayType(tagged_type(dtype.elementType))}
    elif isinstance(dtype, MapType):
        tags = {"M": MapType(StringType(), tagged_type(dtype.valueType))}
    elif isinstance(dtype, StructType):
        tags = {"M": StructType([StructField(f.name, tagged_type(f.dataType)) for f in dtype.fields])}
    elif isinstance(dtype, BinaryType):
        tags = {"B": StringType()}
    else:
        tags = {"S": StringType(), "N": StringType()}
    return StructType([StructField(tag, t) for tag, t in tags.items()])


def untagged(col: Column, dtype: DataType) -> Column:
    """The value of a column of :func:`tagged_type`; what has another tag or doesn't fit the type is null."""
    if isinstance(dtype, ArrayType):
        return F.transform(col["L"], lambda e: untagged(e, dtype.elementType))
    if isinstance(dtype, MapType):
        return F.transform_values(col["M"], lambda k, v: untagged(v, dtype.valueType))
    if isinstance(dtype, StructType):
        fields = F.struct(*[untagged(col["M"][f.name], f.dataType).alias(f.name) for f in dtype.fields])
        return F.when(col["M"].isNotNull(), fields)
    if isinstance(dtype, BinaryType):
        return F.try_to_binary(col["B"], F.lit("base64"))
    text = F.coalesce(col["S"], col["N"])
    return text if isinstance(dtype, StringType) else text.try_cast(dtype)


def exported_listings(lines: DataFrame) -> DataFrame:
    """Every line of a raw export as a row of the change export, its line number as ``change_seq``.

    ``quarantined`` marks lines that aren't a JSON object with an ``Item``
    object and a listing id; only these keep their ``line``.  Payloads stay
    tagged, so that only those of current versions are decoded, later on.
    """
    fields = [f for f in LISTING_ROWS.fields if f.name not in ("change_seq", "exported_at")]
    item = StructType([StructField(f.name, StringType() if f.name == "data" else tagged_type(f.dataType)) for f in fields])
    read = lines.withColumn("_item", F.from_json("line", StructType([StructField("Item", item)]))["Item"])
    data = F.col("_item.data")
    payload = F.coalesce(F.get_json_object(data, "$.S"), F.when(F.get_json_object(data, "$.NULL").isNull(), data))
    rows = read.select(
        *[(payload if f.name == "data" else untagged(F.col("_item")[f.name], f.dataType)).alias(f.name) for f in fields],
        F.col("line_no").alias("change_seq"), F.lit(None).cast("timestamp").alias("exported_at"), "export_file", "line")
    aside = F.col("listing_id").isNull()
    return rows.withColumn("line", F.when(aside, F.col("line"))).withColumn("quarantined", aside)


def tagged(col: Column, dtype: DataType, in_list: bool = False) -> Column:
    """The type-tagged form of a column, generated from its Spark type; null stays null, but is tagged in a list."""
    if isinstance(dtype, StringType):
        tag, value = "S", col
    elif isinstance(dtype, (LongType, IntegerType, ShortType, ByteType, DecimalType, DoubleType, FloatType)):
        tag, value = "N", col.cast("string")
    elif isinstance(dtype, BooleanType):
        tag, value = "BOOL", col
    elif isinstance(dtype, BinaryType):
        tag, value = "B", base64_text(col)
    elif isinstance(dtype, MapType):
        given = F.map_filter(col, lambda k, v: v.isNotNull())
        tag, value = "M", F.transform_values(given, lambda k, v: tagged(v, dtype.valueType))
    elif isinstance(dtype, StructType):
        tag, value = "M", F.struct(*[tagged(col[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    elif isinstance(dtype, ArrayType):
        tag, value = "L", F.transform(col, lambda e: tagged(e, dtype.elementType, in_list=True))
    else:
        raise TypeError(f"no item tag for {dtype.simpleString()}")
    if in_list:
        return F.struct(F.when(col.isNotNull(), value).alias(tag), F.when(col.isNull(), True).alias("NULL"))
    return F.when(col.isNotNull(), F.struct(value.alias(tag)))


def encode_items(rows: DataFrame) -> Column:
    """One ``{"Item": {...}}`` line per row holding every non-null column, tagged."""
    item = F.struct(*[tagged(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in rows.schema.fields])
    return F.to_json(F.struct(item.alias("Item")))


def write_item_lines(rows: DataFrame, path: str, key_columns=("catalog_id", "segment")) -> None:
    """Write the encoded lines of a table as text files."""
    rows.select(encode_items(rows).alias("value")).write.mode("overwrite").text(path)


def run_decode_items(lines: DataFrame, out_dir: str) -> dict[str, int]:
    """Write decoded rows and quarantined lines (with file and reason); return both counts."""
    spark = lines.sparkSession
    decode_items(lines).write.mode("overwrite").parquet(f"{out_dir}/items")
    quarantined_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return {"decoded": spark.read.parquet(f"{out_dir}/items").count(),
            "quarantined": spark.read.parquet(f"{out_dir}/quarantine").count()}
