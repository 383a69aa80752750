"""Running jobs by name, from Python and from the command line."""

from __future__ import annotations

import subprocess
import sys
from decimal import Decimal

from cartwright.plans.registry import parse_input, run_by_name
from cartwright.sinks import files as sinks
from tests.rows import order_items, products


def test_input_specs():
    assert parse_input("/data/x:csv:tab").sep == "\t"
    spec = parse_input("hdfs://nn:8020/data/x:json")
    assert (spec.path, spec.format) == ("hdfs://nn:8020/data/x", "json")
    assert parse_input("/data/x").format == "parquet"


def test_run_by_name_with_other_formats(spark, scratch):
    sinks.write_csv(order_items(spark), f"{scratch}/items", sep="|")
    sinks.write_json(products(spark), f"{scratch}/products")
    out = run_by_name(spark, "top_products_by_revenue",
                      {"order_items": f"{scratch}/items:csv:pipe", "products": f"{scratch}/products:json"},
                      f"{scratch}/out", compression="gzip", params={"k": 2})
    assert [tuple(r) for r in out.collect()] == [(1, Decimal("800.00")), (2, Decimal("250.30"))]
    out = run_by_name(spark, "product_revenue", {"order_items": f"{scratch}/items:csv:pipe",
                                                 "products": f"{scratch}/products:json"},
                      f"{scratch}/as-csv", output_format="csv", sep="tab")
    assert out.count() == 3


def test_command_line_lists_jobs():
    res = subprocess.run([sys.executable, "-m", "cartwright", "--list"], capture_output=True, text=True, check=True)
    assert "top_products_by_revenue:" in res.stdout and "customer_name_codes:" in res.stdout


def test_unknown_names_and_formats_are_refused(spark, scratch):
    import pytest

    from cartwright.plans.exports import JOBS, run_job
    from cartwright.plans.io import Input, Output

    with pytest.raises(KeyError):
        run_job(spark, "no_such_job", {}, Output(f"{scratch}/x"))
    job = JOBS["product_revenue"]
    with pytest.raises(ValueError):
        job.run(spark, {"order_items": Input(f"{scratch}/x", "orc")}, Output(f"{scratch}/y"))
    with pytest.raises(ValueError):
        job.run(spark, {"order_items": Input(f"{scratch}/x")}, Output(f"{scratch}/y"))


def test_command_line_stream_processes_what_has_arrived(spark, scratch):
    from cartwright.sinks.files import write_json
    from tests.rows import order_feed

    write_json(order_feed(spark), f"{scratch}/in/batch=0")
    cmd = [sys.executable, "-m", "cartwright", "stream_order_feed", "--master", "local[2]",
           "--input", f"{scratch}/in/*", "--output", f"{scratch}/out", "--checkpoint", f"{scratch}/progress",
           "--available-now"]
    subprocess.run(cmd, capture_output=True, text=True, check=True, timeout=300)
    assert spark.read.parquet(f"{scratch}/out").count() == 6


def test_reports_run_by_name_to_any_format(spark, scratch, data_dir):
    from cartwright.plans.registry import run_report

    out = run_report(spark, "orders_per_status", f"{data_dir}/sf0.001", f"{scratch}/status", "csv")
    assert out.columns == ["order_status", "count"] and out.count() > 0
    header = open(sorted(__import__("glob").glob(f"{scratch}/status/part-*"))[0]).readline().strip()
    assert header == "order_status,count"
    cmd = [sys.executable, "-m", "cartwright", "report", "top_customers_by_spend", "--master", "local[2]",
           "--tables", f"{data_dir}/sf0.001", "--output", f"{scratch}/top", "--format", "json", "--param", "k=3"]
    subprocess.run(cmd, capture_output=True, text=True, check=True, timeout=300)
    assert spark.read.json(f"{scratch}/top").count() == 3
