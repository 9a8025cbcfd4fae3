"""The raw CSV listing feed: typed scanning, line validation and quarantine.

The feed arrives as CSV files of about a thousand lines, each starting with a
header. Two readers cover it:

* ``scan_csv`` is Spark's CSV reader with a declared schema, tolerant of bad
  fields (a field that does not parse is null, the rest of the line is kept).
* ``validate_lines`` is the strict ingest check over lines that carry their
  file name and line number. Every rule is a native column expression, so
  validation is a narrow map with no shuffle, and the same function serves the
  batch and the streaming ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header line of every feed file, which is also the column order.
FEED_HEADER = "listing_id,dealer_id,listed_at,carat,cut,color,clarity,depth,table,price,x,y,z"
FEED_COLUMNS = FEED_HEADER.split(",")
# Declared types of the feed columns.
FEED_TYPES = {
    "listing_id": "bigint",
    "dealer_id": "bigint",
    "listed_at": "timestamp",
    "carat": "double",
    "cut": "string",
    "color": "string",
    "clarity": "string",
    "depth": "double",
    "table": "double",
    "price": "int",
    "x": "double",
    "y": "double",
    "z": "double",
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A comma that is followed by an even number of double quotes, i.e. not inside a quoted field.
_FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_SCIENTIFIC = _DECIMAL[:-1] + r"([eE][+-]?[0-9]+)?$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_NUMERIC_KIND = {"bigint": _INTEGER, "int": _INTEGER, "double": _DECIMAL}


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of every CSV file under ``path`` (headers skipped, bad fields null).

    Lines that are empty or hold only blanks are skipped and a carriage return ending a
    line is not data; quotes around a field are removed; short lines get null trailing
    fields and extra fields are dropped. Text keeps case and spaces.
    """
    # Decimals are read as text first: the reader would also take '0.7d' and 'NaN' for numbers.
    decimals = [c for c in FEED_COLUMNS if FEED_TYPES[c] == "double"]
    schema = ", ".join(f"`{c}` {'string' if c in decimals else FEED_TYPES[c]}" for c in FEED_COLUMNS)
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", TIME_FORMAT)
        .option("timeZone", "UTC")
        .option("recursiveFileLookup", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .csv(path)
    )
    return rows.withColumns({c: F.when(F.col(c).rlike(_SCIENTIFIC), F.col(c)).try_cast("double") for c in decimals})


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def _is_null_text(field: Column) -> Column:
    return (field == "") | (field == "NA")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Classify feed lines and type the good ones.

    ``lines`` has file_name, line_no and line. Header lines (line 1 or a line
    equal to the header) and empty lines are dropped. Every other line gets
    ``reason``: null for a good line, else the first rule it breaks; good lines
    carry the typed feed columns (an empty or 'NA' field is null, allowed except
    for listing_id and listed_at).
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    df = lines.withColumn("_text", text).filter(
        (F.col("_text") != "") & (F.col("_text") != FEED_HEADER) & (F.col("line_no") != 1)
    )
    # The search for commas outside quotes is slow, and most lines have no quotes.
    quoted = F.transform(F.split(F.col("_text"), _FIELD_SEPARATOR), _unquote)
    fields = F.when(F.contains("_text", F.lit('"')), quoted).otherwise(F.split(F.col("_text"), ","))
    # Exploding a one-element array keeps the optimizer from splitting the line anew for every check of a field.
    df = df.select("file_name", "line_no", "_text", F.explode(F.array(fields)).alias("_fields"))
    raw = {c: F.get(F.col("_fields"), i) for i, c in enumerate(FEED_COLUMNS)}

    checks: list[tuple[Column, str]] = [(F.size("_fields") != len(FEED_COLUMNS), "field count")]
    typed = {}
    for c in FEED_COLUMNS:
        kind = FEED_TYPES[c]
        field = raw[c]
        missing = _is_null_text(field)
        if c in ("listing_id", "listed_at"):
            checks.append((missing, f"{c} missing"))
        if kind == "timestamp":
            # Feed times are UTC whatever the session time zone.
            value = F.try_to_timestamp(F.when(field.rlike(_TIMESTAMP), F.concat(field, F.lit("Z"))), F.lit(TIME_FORMAT + "X"))
            checks.append((~missing & value.isNull(), f"{c} not a timestamp"))
        elif kind in _NUMERIC_KIND:
            value = F.when(field.rlike(_NUMERIC_KIND[kind]), field).try_cast(kind)
            checks.append((~missing & value.isNull(), f"{c} not {'an integer' if kind != 'double' else 'a number'}"))
        else:
            value = F.when(~missing, field)
        typed[c] = F.when(~missing, value).cast(kind)

    reason = F.lit(None).cast("string")
    for failed, why in reversed(checks):
        reason = F.when(failed, F.lit(why)).otherwise(reason)
    return df.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("_text").alias("line"),
        reason.alias("reason"),
        *[v.alias(c) for c, v in typed.items()],
    )


def good_lines(checked: DataFrame) -> DataFrame:
    """Typed listings of the lines that passed, keyed by file_name and line_no."""
    return checked.filter(F.col("reason").isNull()).select("file_name", "line_no", *FEED_COLUMNS)


def quarantined_lines(checked: DataFrame) -> DataFrame:
    """file_name, line_no, the raw line and the reason of every line that failed."""
    return checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def lines_of_files(files: DataFrame, root: str) -> DataFrame:
    """Split whole-file rows (``path``, ``value``) into numbered lines named relative to ``root``.

    Each feed file is small (about a thousand lines), so one file per row is a
    bounded unit; ``posexplode`` numbers its lines from 1 in file order.
    """
    prefix = root.rstrip("/") + "/"
    name = F.regexp_replace(F.col("path"), r"^.*?\Q" + prefix + r"\E", "")
    parts = F.posexplode(F.split(F.col("value"), "\n"))
    exploded = files.select(name.alias("file_name"), parts.alias("pos", "line"))
    # A file ending in a newline yields one empty piece after it; validate_lines drops it as empty.
    return exploded.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
