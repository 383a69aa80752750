"""File and catalog writers.

``mode`` is Spark's save mode: ``"overwrite"`` replaces earlier output, ``"errorifexists"`` makes
the job fail (leaving the target untouched) when the target already exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.lines import join_fields, text_columns
from cartwright.sources.files import AVRO, TEXT_TIMESTAMP_FORMAT


def write_parquet(df: DataFrame, path: str, compression: str = "snappy", mode: str = "overwrite",
                  partition_by: Sequence[str] = ()) -> None:
    """Parquet; ``compression`` is e.g. ``gzip``, ``snappy``, ``zstd`` or ``none``."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_default(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> None:
    """The session's default data source (``spark.sql.sources.default``, Parquet unless changed)."""
    writer = df.write.mode(mode)
    (writer.option("compression", compression) if compression else writer).save(path)


def write_json(df: DataFrame, path: str, compression: str = "none", mode: str = "overwrite") -> None:
    """JSON lines, one object per row; null fields are left out of the object.
    Timestamps are ISO-8601 in UTC and dates ``yyyy-MM-dd``."""
    (df.write.mode(mode).option("compression", compression).option("timeZone", "UTC")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))


def write_avro(df: DataFrame, path: str, compression: str = "deflate", mode: str = "overwrite") -> None:
    """Avro container files; ``compression`` is ``deflate``, ``snappy``, ``bzip2``, ``xz`` or ``uncompressed``."""
    df.write.mode(mode).format(AVRO).option("compression", compression).save(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = False,
              compression: str = "none", mode: str = "overwrite") -> None:
    """Delimited text with quoting where needed; a header line in each part file if asked.

    A null is an empty field and an empty string is ``""``; leading and trailing spaces are kept.
    """
    (df.write.mode(mode).option("sep", sep).option("header", header)
     .option("quote", '"').option("escape", '"')
     .option("compression", compression).option("timeZone", "UTC")
     .option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_lines(lines: DataFrame | Column, path: str, compression: str = "none",
                mode: str = "overwrite") -> None:
    """One string column as raw text lines (no quoting); ``compression`` e.g. gzip, bzip2, deflate."""
    lines.write.mode(mode).option("compression", compression).text(path)


def write_delimited_text(df: DataFrame, path: str, sep: str, compression: str = "none",
                         mode: str = "overwrite", null_token: str = "") -> None:
    """Every column joined by ``sep`` into raw lines, a null as ``null_token``."""
    write_lines(df.select(join_fields(sep, text_columns(df), null_token).alias("value")), path,
                compression, mode)


def write_single_text_file(lines: DataFrame, path: str, order_by: Sequence[Column],
                           compression: str = "none", mode: str = "overwrite") -> None:
    """Lines as exactly one file, in ``order_by`` order.

    Everything goes through one task, so use this only for results whose size is bounded
    independently of the input (one row per category, say).
    """
    (lines.repartition(1).sortWithinPartitions(*order_by).select("value")
     .write.mode(mode).option("compression", compression).text(path))


def write_xml(df: DataFrame, path: str, root_tag: str, row_tag: str, mode: str = "overwrite",
              compression: str = "none") -> None:
    """XML with one ``row_tag`` element per row under ``root_tag``; null columns are left out."""
    (df.write.mode(mode).option("compression", compression).option("rootTag", root_tag).option("rowTag", row_tag)
     .option("timeZone", "UTC").xml(path))


def write_sequence_file(df: DataFrame, path: str, sep: str = "|", mode: str = "overwrite") -> None:
    """An uncompressed Hadoop SequenceFile of Text keys and values: the first column is the key,
    the others, joined by ``sep``, are the value. Nulls are written as empty text.

    There is no DataFrame SequenceFile writer, so this is the one place that leaves the
    DataFrame API: the rows are formatted by Spark expressions first and only the two strings
    cross into Python, in the partitions that ``df`` has.
    """
    key, *values = text_columns(df)
    if not values:
        raise ValueError("a SequenceFile needs a key column and at least one other column")
    pairs = df.select(F.coalesce(key, F.lit("")).alias("key"), join_fields(sep, values).alias("value"))
    if mode != "overwrite":
        pairs.rdd.map(tuple).saveAsSequenceFile(path)
        return
    # This writer has no save modes and refuses a folder that exists. So Spark's text writer first empties the
    # folder, leaving no data file, and the check is off while the records are written.
    pairs.limit(0).write.mode("overwrite").partitionBy("key").text(path)
    settings, check = df.sparkSession.sparkContext._jsc.sc().conf(), "spark.hadoop.validateOutputSpecs"
    before = settings.get(check, "true")
    settings.set(check, "false")
    try:
        pairs.rdd.map(tuple).saveAsSequenceFile(path)
    finally:
        settings.set(check, before)


def read_sequence_file(spark: SparkSession, path: str, names: Sequence[str] = ("key", "value")) -> DataFrame:
    """A Text/Text SequenceFile as a two-column DataFrame."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text",
                                          minSplits=spark.sparkContext.defaultParallelism)
    return spark.createDataFrame(rdd, f"{names[0]} string, {names[1]} string")


def table_provider(spark: SparkSession) -> str:
    """``hive`` when the session has Hive support, else Spark's native table provider."""
    impl = spark.conf.get("spark.sql.catalogImplementation", "in-memory")
    return "hive" if impl == "hive" else "native"


def save_table(df: DataFrame, name: str, mode: str = "errorifexists", file_format: str = "parquet",
               compression: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Create a catalog table from ``df``.

    With Hive support the table is a Hive table stored as ``file_format``; otherwise it is a
    Spark data source table of the same format. Partitioned tables get one folder per value,
    nulls included.
    """
    spark = df.sparkSession
    writer = df.write.mode(mode)
    if table_provider(spark) == "hive":
        if partition_by:
            # Hive writes partitions from the data's values only with dynamic partitioning on.
            spark.conf.set("hive.exec.dynamic.partition", "true")
            spark.conf.set("hive.exec.dynamic.partition.mode", "nonstrict")
        writer = writer.format("hive").option("fileFormat", file_format)
        if compression:
            writer = writer.option("compression", compression)
    else:
        writer = writer.format(file_format)
        if compression:
            writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def save_bucketed_table(df: DataFrame, name: str, by: str, buckets: int, mode: str = "errorifexists") -> None:
    """Create a catalog table laid out in ``buckets`` by a hash of one column.

    Tables with the same buckets can be joined and grouped by that column without a shuffle. They are Spark's own Parquet
    tables with Hive support, too, as Spark doesn't use the buckets of Hive tables.
    """
    df.repartition(buckets, by).write.mode(mode).format("parquet").bucketBy(buckets, by).sortBy(by).saveAsTable(name)
