"""File and catalog readers with declared schemas.

Parquet columns are selected by name, so a projection reads only the columns a job uses and
filters reach the scan. Text formats are read with the declared schema rather than inferred, so
ids stay numbers, zip codes keep their leading zeros and no extra pass over the data is needed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.schemas import RETAIL_TABLES, ddl

# Spark's Avro source, named by class: the short name `avro` only resolves when the Avro
# package is registered, the class name resolves whenever its jar is on the class path.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Text timestamps in delimited files and JSON are UTC wall-clock values.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def conform(df: DataFrame, schema: T.StructType, optional: Collection[str] = ()) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to the declared types.

    A table whose columns are named by position (``_c0``, ``_c1``, ...) gets the declared names in
    order. A column that is missing stops the read, unless it is named in ``optional``: then it is
    null.
    """
    if df.columns == [f"_c{at}" for at in range(len(df.columns))]:
        df = df.toDF(*[field.name for field in schema.fields[:len(df.columns)]],
                     *df.columns[len(schema.fields):])
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present and f.name not in optional]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}; found: {', '.join(df.columns)}")
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            col = F.col(f"`{src}`")
            if df.schema[src].dataType != field.dataType:
                col = col.cast(field.dataType)
            cols.append(col.alias(field.name))
    return df.select(*cols)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


CATALOG_PREFIX = "catalog:"


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Load retail tables, conformed to their declared schemas.

    ``source`` is a folder holding ``<name>.parquet`` for each table, or ``catalog:<database>``
    for catalog tables named after the retail tables in that database.
    """
    if source.startswith(CATALOG_PREFIX):
        database = source[len(CATALOG_PREFIX):]
        return [read_table(spark, f"{database}.{n}", RETAIL_TABLES[n]) for n in names]
    return [read_parquet(spark, f"{source.rstrip('/')}/{n}.parquet", RETAIL_TABLES[n]) for n in names]


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = False, null_value: str | None = None,
                   keep_empty_strings: bool = False, multiline: bool = False,
                   mode: str = "FAILFAST") -> DataFrame:
    """Headerless (or headed) delimited text read with a declared schema.

    An empty unquoted field is null. With ``keep_empty_strings`` a quoted empty field (``""``)
    stays an empty string, so nulls and empty strings round-trip as distinct values. ``mode`` is
    Spark's parse mode: ``FAILFAST`` (the default) stops on a record that does not fit the schema
    instead of silently turning it into nulls; ``PERMISSIVE`` and ``DROPMALFORMED`` are the
    lenient choices. Exports whose lines may be malformed are better read with
    :func:`cartwright.sources.records.parse_delimited_records`, which keeps rejects aside.
    """
    reader = (spark.read.schema(ddl(schema))
              .option("sep", sep).option("header", header)
              .option("quote", '"').option("escape", '"')
              .option("mode", mode)
              .option("timeZone", "UTC").option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("multiLine", multiline))
    if keep_empty_strings:
        # A null is an empty unquoted field; pick a null marker no value equals so that a
        # quoted empty field is read as "" instead of null.
        reader = reader.option("nullValue", null_value if null_value is not None else "\u0000")
    elif null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType, mode: str = "FAILFAST") -> DataFrame:
    """JSON lines with a declared schema; timestamps in ISO-8601 or `yyyy-MM-dd HH:mm:ss`, UTC.
    ``mode`` is Spark's parse mode, as for :func:`read_delimited`."""
    return (spark.read.schema(ddl(schema)).option("timeZone", "UTC")
            .option("mode", mode).json(path))


#: Holds a line that is no JSON record, which then has no other values.
BROKEN_LINE = "broken_line"


def feed_schema(schema: T.StructType) -> str:
    """The declared schema plus :data:`BROKEN_LINE`, for readers that keep broken lines."""
    return f"{ddl(schema)}, {BROKEN_LINE} string"


def read_json_keeping_broken(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines as :func:`read_json`, with lines that can't be read kept in :data:`BROKEN_LINE`."""
    return (spark.read.schema(feed_schema(schema)).option("timeZone", "UTC").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", BROKEN_LINE).json(path))


def read_avro(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    df = spark.read.format(AVRO).load(path)
    return conform(df, schema) if schema is not None else df


def read_xml(spark: SparkSession, path: str, schema: T.StructType, row_tag: str) -> DataFrame:
    """XML records, one per ``row_tag`` element; surrounding spaces in values are kept."""
    return (spark.read.schema(ddl(schema)).option("rowTag", row_tag)
            .option("ignoreSurroundingSpaces", False).option("timeZone", "UTC")
            .option("mode", "FAILFAST").xml(path))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines as one ``value`` column (line breaks ``\\n``, ``\\r\\n`` or ``\\r`` split lines)."""
    return spark.read.text(path)


def read_table(spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
    df = spark.table(name)
    return conform(df, schema) if schema is not None else df
