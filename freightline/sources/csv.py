"""Reading landed CSV files of raw order lines.

Files are headed, comma-separated and Latin-1 encoded; a field holding a comma, quote or
line break is quoted with '"' and inner quotes are doubled. Columns bind by their cleaned
header name, in any order; extra columns are ignored and a missing one is an error.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightline.functions.columns import NULL_TOKENS, null_if_token
from freightline.schemas import ORDER_LINES

# Text layout of instants in landed files: UTC wall-clock time.
INSTANT_FORMAT = "yyyy-MM-dd HH:mm:ss"


# Spaces and hyphens separate the words of a header as '_' does; parentheses are dropped.
_SEPARATORS = str.maketrans(" -", "__", "()")


class HeaderError(ValueError):
    """Headers are missing, or two of them clean to the same name."""


def clean_header(name: str) -> str:
    """The column name that a header stands for: 'Order Id (DateOrders)' gives 'order_id_dateorders'.

    Outer white space goes, and so do parentheses. Runs of '_' are kept ('A - B' gives 'a___b').
    """
    return name.strip().translate(_SEPARATORS).lower()


def header_mapping(raw_names: Sequence[str]) -> list[tuple[int, str, str]]:
    """(position from 1, raw header, clean name); fails if two headers clean to one name."""
    rows = [(i, raw, clean_header(raw)) for i, raw in enumerate(raw_names, start=1)]
    seen: dict[str, str] = {}
    for _, raw, clean in rows:
        if clean in seen:
            raise HeaderError(f"headers {seen[clean]!r} and {raw!r} both clean to {clean!r}")
        seen[clean] = raw
    return rows


def header_table(spark: SparkSession, raw_names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(header_mapping(raw_names), "position int, raw_name string, clean_name string")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned header name."""
    return df.toDF(*[clean for _, _, clean in header_mapping(df.columns)])


def _reader(spark: SparkSession, encoding: str, multi_line: bool):
    return (
        spark.read.option("header", "true")
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("mode", "FAILFAST")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def headers(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> list[tuple[list[str], list[str], bool]]:
    """The headers at ``path``, each as its cells as written, the paths of the files that have it, and
    whether a field in them may hold a line break.

    A field with a line break leaves an odd number of quotes on the line where it begins. A carriage
    return may end a line or stand in a field, so it counts as a line break too. All of this is
    found in a scan of the files' text, without parsing it. The names
    of the files come to the driver, as they do whenever Spark lists a folder.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.decode(F.col("value").cast("binary"), encoding).alias("value"),
        F.monotonically_increasing_id().alias("place"),
    )
    first = F.when(F.col("block") == 0, F.col("place"))
    broken = F.contains("value", F.lit("\r")) | (F.length(F.regexp_replace("value", '[^"]+', "")) % 2 == 1)
    files = lines.groupBy("file").agg(
        F.regexp_extract(F.min_by("value", first), "^[^\r]*", 0).alias("header"), F.bool_or(broken).alias("broken")
    )
    found = files.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"), F.bool_or("broken").alias("broken"))
    rows = [
        (next(csv.reader([row["header"]]), []), list(map(unquote, row["files"])), row["broken"])
        for row in found.orderBy("files").collect()
    ]
    # Spark lists one folder faster than its files one by one.
    return [(cells, [path], broken) for cells, _, broken in rows] if len(rows) == 1 else rows


def csv_header_table(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """(position, raw_name, clean_name) for the headers of the CSV files at ``path``.

    Fails if two headers clean to one name. Of files with different headers the first counts.
    """
    return header_table(spark, headers(spark, path, encoding)[0][0])


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.TimestampType):
        # The text is UTC wall-clock time; parse it with an explicit offset so the instant does
        # not depend on the session time zone.
        return F.to_timestamp(F.concat(text, F.lit(" +00:00")), f"{INSTANT_FORMAT} XXX")
    if isinstance(data_type, T.TimestampNTZType):
        return F.to_timestamp_ntz(text, F.lit(INSTANT_FORMAT))
    if isinstance(data_type, T.StringType):
        return text
    return text.cast(data_type)


def bind_by_name(
    raw: DataFrame, schema: T.StructType = ORDER_LINES, null_tokens: Iterable[str] = NULL_TOKENS
) -> DataFrame:
    """Select the schema's columns, typed, from an all-text frame with cleaned names.

    An empty field or a missing-value token becomes null; other text keeps its spaces and case.
    """
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise HeaderError(f"required columns missing from the file: {', '.join(missing)}")
    tokens = list(null_tokens)
    return raw.select(*[_typed(null_if_token(f.name, tokens), f.dataType).alias(f.name) for f in schema.fields])


def read_order_lines_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = ORDER_LINES,
    encoding: str = "ISO-8859-1",
    multi_line: bool = True,
) -> DataFrame:
    """Read headed Latin-1 CSV files of order lines and type them by ``schema``, binding by name.

    Each file is bound by its own header, so the order of columns may differ between files.
    Fields are read as text first, because a schema given to the CSV reader binds by position.
    ``multi_line`` keeps quoted line breaks inside a field. Files that have such a field are read in
    one task each; Spark splits the others.
    """
    parts = []
    for cells, files, broken in headers(spark, path, encoding):
        # Named by the header that is known already, so Spark need not open the files to name columns.
        text = T.StructType([T.StructField(clean, T.StringType()) for _, _, clean in header_mapping(cells)])
        parts.append(bind_by_name(_reader(spark, encoding, multi_line and broken).schema(text).csv(files), schema))
    if not parts:
        raise HeaderError(f"no file with a header at {path}")
    return reduce(DataFrame.unionByName, parts)
