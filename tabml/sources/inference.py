"""Read CSV files without a declared schema: find each column's narrowest type from all its values, then load the table.

The types come from one aggregate of counts over the raw fields. Counts add up in any order, so neither the
order of files and lines nor the way Spark splits them matters, and every value has its say, not only those of a sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.sources.feed import TIME_FORMAT

_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A comma followed by an even number of double quotes.
_SEPARATOR_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
TYPES = "position int, column_name string, data_type string, filled bigint, numeric bigint"


def _as_type(field: Column, data_type: str) -> Column:
    """``field`` as a value of ``data_type``, null if it isn't one. Times are UTC in any session."""
    if data_type == "timestamp":
        return F.try_to_timestamp(F.when(field.rlike(_TIME), F.concat(field, F.lit("Z"))), F.lit(TIME_FORMAT + "X"))
    if data_type == "string":
        return F.when(field != "", field)
    return F.when(field.rlike(_DECIMAL if data_type == "double" else _WHOLE), field).try_cast(data_type)


def _fields(line: Column) -> Column:
    """The fields of a line without the double quotes around them."""
    plain = F.split(line, ",", -1)
    quoted = F.transform(F.split(line, _SEPARATOR_OUTSIDE_QUOTES, -1), lambda f: F.regexp_replace(f, '^"(.*)"$', "$1"))
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(plain)


def read_fields(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """The column names of the CSV files under ``path`` and one row of raw ``fields`` per data line.

    All files start with the same header; empty lines and repeated headers are no data. Without any file
    content there are no columns.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    line = F.regexp_replace("value", "\r$", "")
    # Lines keep their order within a piece of a file, so the first line of a first piece is a header.
    first = text.where("_metadata.file_block_start = 0").select(line.alias("line")).first()
    if first is None:
        return [], spark.createDataFrame([], "fields array<string>")
    names = spark.range(1).select(_fields(F.lit(first["line"]))).first()[0]
    lines = text.select(line.alias("line")).where((F.col("line") != "") & (F.col("line") != first["line"]))
    return names, lines.select(_fields(F.col("line")).alias("fields"))


def column_types(fields: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per column: its position, name and type, its non-empty fields (``filled``) and those that are decimal numbers.

    The type is the first of int, bigint, double and timestamp that every non-empty field has, else string.
    """
    spark = fields.sparkSession
    counts = []
    for i in range(len(names)):
        field = F.coalesce(F.get("fields", i), F.lit(""))
        counts.append(F.count_if(field != ""))
        counts.append(F.count_if(field.rlike(_DECIMAL)))
        counts += [F.count(_as_type(field, t)) for t in ("int", "bigint", "double", "timestamp")]
    found = [] if not names else list(fields.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first())
    rows = []
    for i, name in enumerate(names):
        filled, numeric, *fitting = found[6 * i : 6 * i + 6]
        types = [t for t, n in zip(("int", "bigint", "double", "timestamp"), fitting, strict=True) if n == filled > 0]
        rows.append((i + 1, name, types[0] if types else "string", filled, numeric))
    return spark.createDataFrame(rows, TYPES)


def typed_rows(fields: DataFrame, types: DataFrame) -> DataFrame:
    """The data lines as a table with the names and types that :func:`column_types` found; empty fields are null."""
    columns = types.orderBy("position").collect()
    return fields.select(*[_as_type(F.get("fields", c["position"] - 1), c["data_type"]).alias(c["column_name"]) for c in columns])


def load_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load the CSV files under ``path`` into a new Parquet table at ``table``; returns the types of its columns."""
    names, fields = read_fields(spark, path)
    types = column_types(fields, names)
    if names:
        typed_rows(fields, types).write.parquet(table)
    return types
