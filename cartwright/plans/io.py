"""Input and output descriptions, and the generic reader and writer behind every job.

A job names the tables it reads and computes a typed result; *where* and *in what form* its
inputs arrive and its result goes is described by :class:`Input` and :class:`Output`, so the same
job runs over Parquet, delimited text, JSON, Avro, XML, raw export lines or catalog tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.functions.lines import join_fields, split_fields, text_columns
from cartwright.schemas import RETAIL_TABLES, ddl
from cartwright.session import gathered
from cartwright.sinks import files as sinks
from cartwright.sources import files as sources
from cartwright.sources.records import parse_delimited_records

INPUT_FORMATS = ("parquet", "csv", "json", "avro", "xml", "table", "lines", "text")
OUTPUT_FORMATS = ("parquet", "csv", "json", "avro", "xml", "text", "default", "table", "sequencefile")


@dataclass(frozen=True)
class Input:
    """Where one input table comes from.

    ``format`` is one of :data:`INPUT_FORMATS`. ``csv`` is delimited text read with the table's
    declared schema (``sep``, ``header``); ``lines`` is a raw delimited export validated line by
    line (malformed lines are left out); ``text`` is raw lines as one ``value`` column; ``table``
    reads the catalog table named by ``path``. ``multiline`` lets quoted CSV values span lines
    (such files cannot be split between tasks, so leave it off when values have no line breaks).
    """

    path: str
    format: str = "parquet"
    sep: str = ","
    header: bool = False
    row_tag: str = "row"
    multiline: bool = False


@dataclass(frozen=True)
class Output:
    """Where and how a job's result is written.

    ``format`` is one of :data:`OUTPUT_FORMATS`; ``table`` writes the catalog table named by
    ``path``. ``mode`` is ``overwrite`` (replace earlier output) or ``errorifexists`` (fail and
    leave existing output alone). ``single_file`` writes one file through one task and is meant
    for results of bounded size. ``few_folders`` groups wide rows for ``partition_by`` by way of
    files instead of a shuffle, and is meant for columns of few values, such as months.
    """

    path: str
    format: str = "parquet"
    compression: str | None = None
    sep: str = ","
    header: bool = False
    mode: str = "overwrite"
    root_tag: str = "rows"
    row_tag: str = "row"
    partition_by: tuple[str, ...] = ()
    single_file: bool = False
    few_folders: bool = False

    def but(self, **changes) -> "Output":
        return replace(self, **changes)


@dataclass(frozen=True)
class LineLayout:
    """How a typed result becomes text lines and how such lines read back.

    ``format`` adds a ``value`` column holding the line; ``parse`` maps a ``value`` column back
    to the typed columns.
    """

    format: Callable[[DataFrame], DataFrame]
    parse: Callable[[DataFrame], DataFrame]


def table_inputs(tables: str, names: Sequence[str]) -> dict[str, Input]:
    """Inputs for retail tables kept as ``<folder>/<name>.parquet`` or, for
    ``catalog:<database>``, as catalog tables ``<database>.<name>``."""
    if tables.startswith(sources.CATALOG_PREFIX):
        database = tables[len(sources.CATALOG_PREFIX):]
        return {n: Input(f"{database}.{n}", "table") for n in names}
    folder = tables.rstrip("/")
    return {n: Input(f"{folder}/{n}.parquet", "parquet") for n in names}


def read_input(spark: SparkSession, table: str, source: Input) -> DataFrame:
    """Read ``table`` (a retail table name) from ``source`` with its declared schema."""
    schema = RETAIL_TABLES[table]
    fmt = source.format
    if fmt == "parquet":
        return sources.read_parquet(spark, source.path, schema)
    if fmt == "csv":
        return sources.read_delimited(spark, source.path, schema, sep=source.sep, header=source.header,
                                      keep_empty_strings=True, multiline=source.multiline)
    if fmt == "json":
        return sources.read_json(spark, source.path, schema)
    if fmt == "avro":
        return sources.read_avro(spark, source.path, schema)
    if fmt == "xml":
        return sources.read_xml(spark, source.path, schema, source.row_tag)
    if fmt == "table":
        return sources.read_table(spark, source.path, schema)
    if fmt == "text":
        return spark.read.option("lineSep", "\n").text(source.path)
    if fmt == "lines":
        raw = spark.read.option("lineSep", "\n").text(source.path)
        records, _ = parse_delimited_records(raw, schema, sep=source.sep)
        return records
    raise ValueError(f"unknown input format {fmt!r}; expected one of {INPUT_FORMATS}")


def write_output(df: DataFrame, out: Output, lines: LineLayout | None = None,
                 order_by: Sequence[Column] = ()) -> None:
    """Write a typed result as described by ``out``; ``order_by`` fixes the row order in the
    files (for ``single_file``, within the one file)."""
    fmt = out.format
    if out.compression not in (None, "none", "uncompressed") and fmt == "sequencefile":
        raise ValueError("SequenceFiles are written uncompressed")
    if fmt == "text":
        if lines is None:
            df = df.withColumn("value", join_fields(out.sep, text_columns(df)))
        else:
            df = lines.format(df)
    if out.single_file:
        df = df.repartition(1).sortWithinPartitions(*order_by)
    elif order_by:
        # Rows with equal sort keys may come in any order, so a hash of the whole row breaks
        # ties: the range partitioner can then split a hot key (a city holding a third of all
        # customers) over several tasks instead of sending it to one.
        df = df.orderBy(*order_by, F.xxhash64(*[F.col(c) for c in df.columns]))
    if out.partition_by and not order_by and not out.single_file:
        # Group rows by the partition columns before a folder-per-value write, so each task
        # writes into few folders instead of a small file into every folder. Adaptive execution
        # splits a partition that grows past the advisory size (a value holding a third of all
        # rows) and merges small ones; unlike a range partitioning it needs no sampling pass.
        df = gathered(df, *out.partition_by) if out.few_folders else df.hint("rebalance", *out.partition_by)
    if fmt == "text":
        df = df.select("value")
    comp = out.compression
    if fmt == "parquet":
        sinks.write_parquet(df, out.path, comp or "snappy", out.mode, out.partition_by)
    elif fmt == "default":
        sinks.write_default(df, out.path, out.mode, comp)
    elif fmt == "json":
        sinks.write_json(df, out.path, comp or "none", out.mode)
    elif fmt == "csv":
        sinks.write_csv(df, out.path, out.sep, out.header, comp or "none", out.mode)
    elif fmt == "avro":
        sinks.write_avro(df, out.path, comp or "deflate", out.mode)
    elif fmt == "xml":
        sinks.write_xml(df, out.path, out.root_tag, out.row_tag, out.mode, comp or "none")
    elif fmt == "text":
        sinks.write_lines(df, out.path, comp or "none", out.mode)
    elif fmt == "table":
        sinks.save_table(df, out.path, out.mode, "parquet", comp, out.partition_by)
    elif fmt == "sequencefile":
        sinks.write_sequence_file(df, out.path, out.sep, out.mode)
    else:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {OUTPUT_FORMATS}")


def read_output(spark: SparkSession, out: Output, schema: T.StructType,
                lines: LineLayout | None = None) -> DataFrame:
    """Read a written result back as typed columns (the inverse of :func:`write_output`)."""
    fmt = out.format
    if fmt in ("parquet", "default"):
        reader = spark.read.schema(ddl(schema)) if out.partition_by else spark.read
        df = reader.parquet(out.path) if fmt == "parquet" else reader.load(out.path)
        return sources.conform(df, schema)
    if fmt == "json":
        return sources.read_json(spark, out.path, schema)
    if fmt == "csv":
        return sources.read_delimited(spark, out.path, schema, sep=out.sep, header=out.header,
                                      keep_empty_strings=True)
    if fmt == "avro":
        return sources.read_avro(spark, out.path, schema)
    if fmt == "xml":
        return sources.read_xml(spark, out.path, schema, out.row_tag)
    if fmt == "table":
        return sources.read_table(spark, out.path, schema)
    if fmt == "sequencefile":
        pairs = sinks.read_sequence_file(spark, out.path)
        key, *names = schema.fields
        parts = [F.col("key"), *(split_fields("value", out.sep, len(names)) if len(names) > 1 else [F.col("value")])]
        return pairs.select(*[part.try_cast(f.dataType).alias(f.name) for part, f in zip(parts, [key, *names])])
    if fmt == "text":
        raw = spark.read.option("lineSep", "\n").text(out.path)
        if lines is not None:
            return lines.parse(raw)
        if schema.fieldNames() == ["value"]:
            return raw
        parts = split_fields("value", out.sep, len(schema.fields))
        return raw.select(*[p.try_cast(f.dataType).alias(f.name) if not isinstance(f.dataType, T.StringType)
                            else p.alias(f.name) for p, f in zip(parts, schema.fields)])
    raise ValueError(f"unknown output format {fmt!r}")


@dataclass(frozen=True)
class Job:
    """A retail job: the tables it reads, its transform, its typed result and default output."""

    name: str
    doc: str
    tables: tuple[str, ...]
    transform: Callable[..., DataFrame]
    result: T.StructType | Callable[..., T.StructType]
    output: Output
    inputs: dict[str, Input] = field(default_factory=dict)
    lines: LineLayout | None = None
    order_by: Callable[[], Sequence[Column]] | None = None

    def plan(self, spark: SparkSession, inputs: dict[str, Input], **params) -> DataFrame:
        """The job's typed result as a lazy DataFrame, before anything is written."""
        missing = [t for t in self.tables if t not in inputs]
        if missing:
            raise ValueError(f"{self.name}: no input given for {missing}")
        return self.transform(*[read_input(spark, t, inputs[t]) for t in self.tables], **params)

    def run(self, spark: SparkSession, inputs: dict[str, Input], output: Output, **params) -> DataFrame:
        """Read ``inputs`` (one per table), transform, write to ``output``; return the written
        result read back."""
        result = self.plan(spark, inputs, **params)
        write_output(result, output, self.lines, self.order_by() if self.order_by else ())
        return read_output(spark, output, self.result_schema(**params), self.lines)

    def result_schema(self, **params) -> T.StructType:
        """The typed result's schema (some jobs' columns depend on their parameters)."""
        return self.result(**params) if callable(self.result) else self.result
