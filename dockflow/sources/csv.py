"""Latin-1 CSV exports of station lists and trip logs.

Operators publish their station lists and trip logs as ISO-8859-1 CSV files with a header
row.  The header names often carry stray spaces, fields are quoted with doubled quotes,
and missing values are spelled in several ways.  These readers turn such files into typed
DataFrames without touching the values themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a missing value in the exports, besides the empty field.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "None")

STATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("go_live_date", T.DateType()),
])

TRIP_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("start_station", T.LongType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("end_station", T.LongType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
    T.StructField("bike_id", T.LongType()),
    T.StructField("plan_duration", T.IntegerType()),
    T.StructField("trip_route_category", T.StringType()),
    T.StructField("passholder_type", T.StringType()),
    T.StructField("bike_type", T.StringType()),
])


def strip_headers(df: DataFrame) -> DataFrame:
    """Remove surrounding whitespace from every column name; values are untouched.

    Raises ``ValueError`` when two names would become equal, instead of silently
    producing an ambiguous table.
    """
    names = [name.strip() for name in df.columns]
    seen: dict[str, str] = {}
    for raw, clean in zip(df.columns, names):
        if clean in seen:
            raise ValueError(
                f"column names {seen[clean]!r} and {raw!r} both become {clean!r} after stripping")
        seen[clean] = raw
    return df.toDF(*names)


def null_tokens_to_null(column: Column) -> Column:
    """Map the empty string and the missing-value tokens to NULL, keeping all other text."""
    return F.when(column.isin("", *NULL_TOKENS), F.lit(None)).otherwise(column)


def _raw_csv(spark: SparkSession, path: str | list[str], multiline: bool) -> DataFrame:
    # Every column is read as text: the typed cast happens by name afterwards, so one odd
    # token cannot turn a numeric column into a string column, and no inference pass runs.
    reader = (spark.read
              .option("header", True)
              .option("encoding", "ISO-8859-1")
              .option("quote", '"')
              .option("escape", '"')
              .option("multiLine", multiline)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE"))
    return reader.csv(path)


def typed_from_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Clean null tokens in every text column, then cast the schema's columns by name.

    Columns the schema does not name stay text.  Casts use ``try_cast`` so a malformed
    value becomes NULL rather than failing the whole job; validating jobs compare the text
    and the typed value to find such rows.
    """
    wanted = {field.name: field.dataType for field in schema.fields}
    cols = []
    for name in df.columns:
        cleaned = null_tokens_to_null(F.col(f"`{name}`"))
        dtype = wanted.get(name)
        if dtype is None or isinstance(dtype, T.StringType):
            cols.append(cleaned.alias(name))
        else:
            cols.append(cleaned.try_cast(dtype).alias(name))
    return df.select(*cols)


def read_text_csv(spark: SparkSession, path: str | list[str], multiline: bool = False) -> DataFrame:
    """Read Latin-1 CSV as all-text columns, with stripped headers and nulls for tokens."""
    raw = strip_headers(_raw_csv(spark, path, multiline))
    return raw.select(*[null_tokens_to_null(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def read_stations(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
                  multiline: bool = False) -> DataFrame:
    """Load a station list from Latin-1 CSV with a header into a typed DataFrame.

    Header names are stripped of surrounding whitespace (failing on collisions); values
    keep their spaces, case and accents.  Empty fields and the tokens in ``NULL_TOKENS``
    are NULL.  Without ``schema`` the known station columns are typed (ids BIGINT,
    coordinates DOUBLE, capacity INT, go_live_date DATE).  ``multiline`` must be set when
    quoted fields contain line breaks; it stops Spark from splitting a file across tasks,
    so leave it off for large well-formed exports.
    """
    return typed_from_text(_raw_stripped(spark, path, multiline), schema or STATION_SCHEMA)


def read_trips(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
               multiline: bool = False) -> DataFrame:
    """Load trip logs from one Latin-1 CSV file, a folder of them or a glob.

    Same cleaning as :func:`read_stations`; ``duration`` is always DOUBLE and times are
    UTC instants.  Repeated rows are kept as they are.
    """
    return typed_from_text(_raw_stripped(spark, path, multiline), schema or TRIP_SCHEMA)


def _raw_stripped(spark: SparkSession, path: str | list[str], multiline: bool) -> DataFrame:
    return strip_headers(_raw_csv(spark, path, multiline))


def write_csv(df: DataFrame, path: str, pad_headers: dict[str, str] | None = None,
              mode: str = "error", files: int | None = None) -> None:
    """Write ``df`` as ISO-8859-1 CSV with a header, the format the readers accept.

    Values are written exactly (no trimming); quotes are doubled.  ``pad_headers`` maps a
    column to the header text to write for it, for exports whose headers carry spaces.
    ``files`` repartitions the output into that many files.
    """
    out = df
    if pad_headers:
        out = out.select(*[F.col(f"`{c}`").alias(pad_headers.get(c, c)) for c in df.columns])
    if files is not None:
        out = out.repartition(files)
    (out.write.mode(mode)
     .option("header", True)
     .option("encoding", "ISO-8859-1")
     .option("quote", '"')
     .option("escape", '"')
     .option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))
