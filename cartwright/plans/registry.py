"""Run any retail job by name, with caller-given input paths and formats, codecs, separators
and target.

From Python::

    run_by_name(spark, "top_products_by_revenue",
                inputs={"order_items": "hdfs:///shop/order_items:csv",
                        "products": "hdfs:///shop/products:csv"},
                target="hdfs:///reports/top10", params={"k": 10})

From the shell (see ``python -m cartwright --help``)::

    python -m cartwright top_products_by_revenue \\
        --input order_items=/data/order_items:csv --input products=/data/products:csv \\
        --output /reports/top10 --param k=10
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cartwright.plans.exports import JOBS, run_job
from cartwright.plans.io import INPUT_FORMATS, Input, table_inputs
from cartwright.session import scratch_path


def parse_input(spec: str | Input, default: Input | None = None) -> Input:
    """``path[:format[:sep]]``; format and separator default to the job's usual input.

    The format is recognised from the right, so paths may themselves hold colons
    (``hdfs://namenode:8020/shop/orders:csv``). Separators may be named: tab, pipe, comma, colon.
    """
    if isinstance(spec, Input):
        return spec
    parts = spec.split(":")
    path, fmt, sep = spec, None, None
    if len(parts) >= 2 and parts[-1] in INPUT_FORMATS:
        path, fmt = ":".join(parts[:-1]), parts[-1]
    elif len(parts) >= 3 and parts[-2] in INPUT_FORMATS:
        path, fmt, sep = ":".join(parts[:-2]), parts[-2], parts[-1]
    base = default or Input(path)
    return Input(path, fmt or base.format, _unescape(sep) if sep else base.sep, base.header, base.row_tag,
                 base.multiline)


def _unescape(sep: str) -> str:
    return {"\\t": "\t", "tab": "\t", "pipe": "|", "comma": ",", "colon": ":"}.get(sep, sep)


def run_by_name(spark: SparkSession, name: str, inputs: dict[str, str | Input], target: str,
                output_format: str | None = None, compression: str | None = None, sep: str | None = None,
                mode: str | None = None, params: dict | None = None) -> DataFrame:
    """Run job ``name``; unspecified output settings keep the job's defaults.

    Another format than the job's comes with that format's own default codec. Jobs that write lines
    of a fixed layout take no separator as text. For catalog tables, ``target`` is the table's name.
    """
    job = JOBS[name]
    if output_format and output_format != job.output.format:
        job = replace(job, output=job.output.but(compression=None, header=output_format == "csv"))
    if sep is not None and (output_format or job.output.format) not in ("csv", "text", "sequencefile"):
        raise ValueError(f"{output_format or job.output.format} has no separator")
    if sep is not None and job.lines is not None and (output_format or job.output.format) == "text":
        raise ValueError(f"{name} writes lines of a fixed layout; choose the format csv for another separator")
    resolved = {t: parse_input(s, job.inputs.get(t)) for t, s in inputs.items()}
    changes = {"path": target}
    for key, value in (("format", output_format), ("compression", compression), ("sep", sep), ("mode", mode)):
        if value is not None:
            changes[key] = _unescape(value) if key == "sep" else value
    return run_job(spark, name, resolved, job.output.but(**changes), **(params or {}))


def plan_by_name(spark: SparkSession, name: str, inputs: dict[str, str | Input],
                 params: dict | None = None) -> DataFrame:
    """Job ``name``'s result as a lazy DataFrame, to inspect its plan before running it."""
    job = JOBS[name]
    resolved = {t: parse_input(s, job.inputs.get(t)) for t, s in inputs.items()}
    return job.plan(spark, resolved, **(params or {}))


def run_job_by_name(spark: SparkSession, tables: str, name: str = "top_products_by_revenue",
                    target: str | None = None) -> DataFrame:
    """Run job ``name`` over the retail tables (a folder of Parquet files, or ``catalog:<database>``),
    writing its usual output format."""
    inputs = table_inputs(tables, JOBS[name].tables)
    if target is None:
        to_table = JOBS[name].output.format == "table"
        target = f"{name}_{uuid.uuid4().hex[:12]}" if to_table else scratch_path(spark, f"out-{name}")
    return run_by_name(spark, name, inputs, target)


def _reports() -> dict:
    from cartwright.plans import analyses, reports, visits

    return {name[len("run_"):]: getattr(module, name) for module in (reports, analyses, visits) for name in dir(module) if name.startswith("run_")}


def report_names() -> list[str]:
    """Names of the reports that can be run over the retail tables."""
    return sorted(_reports())


def run_report(spark: SparkSession, name: str, tables: str, target: str, output_format: str = "parquet",
               compression: str | None = None, sep: str = ",", mode: str = "overwrite",
               params: dict | None = None) -> DataFrame:
    """Run report ``name`` over the retail tables (a folder of Parquet files or
    ``catalog:<database>``) and write its result to ``target``; returns the result read back."""
    from cartwright.plans.io import Output, read_output, write_output

    if name not in report_names():
        raise KeyError(f"unknown report {name!r}; known reports: {', '.join(report_names())}")
    result = _reports()[name](spark, tables, **(params or {}))
    out = Output(target, output_format, compression, _unescape(sep), header=output_format == "csv", mode=mode)
    write_output(result, out)
    return read_output(spark, out, result.schema)
