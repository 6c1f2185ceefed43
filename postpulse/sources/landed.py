"""Landed JSON Lines: one post record per line, parsed once into a ``VARIANT``.

Lines that are empty or only white space are not records. Every other line is
one record; a line that is not a JSON object (truncated, an array, a bare
value) is kept as a record whose fields are null, so that counts never hide
malformed input. A trailing carriage return is not part of a record. Of a name
that an object repeats, the last value counts.

The fields come from a schema that the caller gives, or from one that is found in
the records themselves.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Fields of a landed post record that the reports read, unless a caller asks for others.
RECORD_SCHEMA = "id BIGINT, date STRING, content STRING, user STRUCT<username: STRING>"

# Empty or white space only: ASCII and Unicode spaces, separators and
# the information separators that Python also treats as white space.
_BLANK = r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]*$"
#: Stands behind each line while it is parsed, to notice text after the record.
_LINE_END = 7_316_717_653_133_062
_REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"
#: How the JSON types that fit a column type are written by ``schema_of_variant``.
_FITTING = {"string": "STRING", "bigint": "BIGINT", "double": r"BIGINT|DOUBLE|DECIMAL\(.*\)", "boolean": "BOOLEAN"}


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def is_blank(line: Column) -> Column:
    return line.rlike(_BLANK)


def with_records(lines: DataFrame, line: str) -> DataFrame:
    """``lines`` with ``record``: the JSON object that a line holds, or null if it is anything else.

    The line is parsed once, however many fields are read from it: no filter on a
    field moves below the generator that holds the parsed value, to parse again there.
    """
    spark = lines.sparkSession
    before = spark.conf.get(_REPEATED_NAMES)
    spark.conf.set(_REPEATED_NAMES, "true")  # the expression keeps the setting it was made with
    try:
        values = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f",{_LINE_END}]")))
        parsed = lines.select("*", F.explode(F.array(values)).alias("_values"))
    finally:
        spark.conf.set(_REPEATED_NAMES, before)
    whole = F.col(line).rlike(r"^[ \t\r\n]*\{") & (F.try_variant_get("_values", "$[1]", "bigint") == _LINE_END)
    return parsed.withColumn("record", F.when(whole, F.try_variant_get("_values", "$[0]", "variant"))).drop("_values")


def typed_value(json: Column, kind: DataType) -> Column:
    """A JSON value as a column type, or null if it is of another type."""
    if isinstance(kind, StructType):
        is_object = F.schema_of_variant(json).startswith("OBJECT<")
        return F.when(is_object, F.struct(*(typed_field(json, f.name, f.dataType).alias(f.name) for f in kind)))
    if isinstance(kind, ArrayType):
        elements = F.try_variant_get(json, "$", "array<variant>")
        return F.when(F.schema_of_variant(json).startswith("ARRAY<"), F.transform(elements, lambda e: typed_value(e, kind.elementType)))
    name = kind.simpleString()
    return F.when(F.schema_of_variant(json).rlike(f"^({_FITTING[name]})$"), F.try_variant_get(json, "$", name))


def typed_field(record: Column, path: str, kind: DataType) -> Column:
    """The value at a path of names joined by '.', which match in exact case."""
    place = "$" + "".join(f"['{name}']" for name in path.split("."))
    return typed_value(F.try_variant_get(record, place, "variant"), kind)


def record_fields(schema: str = RECORD_SCHEMA) -> list[Column]:
    """The fields of ``schema`` from the column ``record``; absent ones and those of another type are null."""
    return [typed_field(F.col("record"), f.name, f.dataType).alias(f.name) for f in StructType.fromDDL(schema)]


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the JSON Lines files in ``folder``, as ``line``.

    Only text and JSON files count, at any depth, so the folders of landed
    batches and result tables under ``<folder>/output`` do not get in the way.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{txt,json,jsonl}")
    return reader.text(folder).select(F.col("value").alias("line"))


def _column_type(found: DataType) -> DataType:
    """The column type for what ``schema_of_variant_agg`` found: values of several types are kept as their text."""
    if isinstance(found, StructType) and found.fields:
        return StructType([StructField(f.name, _column_type(f.dataType)) for f in found])
    if isinstance(found, ArrayType):
        return ArrayType(_column_type(found.elementType))
    if isinstance(found, DecimalType):
        return DoubleType()
    return StringType() if isinstance(found, (NullType, VariantType, StructType)) else found


def infer_schema(records: DataFrame) -> StructType:
    """The nested fields of all values in ``record``, whatever files or lines they came from."""
    found = records.agg(F.schema_of_variant_agg("record")).first()[0] or "VOID"
    kind = DataType.fromDDL(re.sub(r"(^|: |ARRAY<)OBJECT<", r"\1STRUCT<", found))
    return _column_type(kind) if isinstance(kind, StructType) and kind.fields else StructType()


def records_of(lines: DataFrame, line_col: str = "line", schema: str | None = RECORD_SCHEMA) -> DataFrame:
    """The fields of ``schema`` from non-blank lines, by default ``(id, date, content, user)``.

    Without a schema it is found in a first pass over the lines. A field then has the
    type that fits all its values; if they mix, it is text, with other values as compact JSON.
    """
    # A carriage return at the end is white space to the parser.
    records = with_records(lines.select(F.col(line_col).alias("line")).where(~is_blank(F.col("line"))), "line")
    if schema is not None:
        return records.select(*record_fields(schema))
    return typed_records(records)


def typed_records(records: DataFrame) -> DataFrame:
    """All fields of the JSON objects in ``line``, with the types that ``infer_schema`` finds; null where ``record`` is."""
    whole = F.when(F.col("record").isNotNull(), F.from_json("line", infer_schema(records)))
    return records.select(whole.alias("r")).select("r.*")


def read_landed_records(spark: SparkSession, folder: str, schema: str | None = RECORD_SCHEMA) -> DataFrame:
    """Records of a landed JSON Lines folder, malformed lines included as null records."""
    return records_of(read_landed_lines(spark, folder), schema=schema)
