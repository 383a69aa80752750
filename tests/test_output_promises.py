"""What jobs promise about their output files: replaced content, codec, format and row order."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartwright.plans.exports import JOBS
from cartwright.plans.io import table_inputs


def run(spark, data_dir, name, target, **params):
    job = JOBS[name]
    return job.run(spark, table_inputs(f"{data_dir}/sf0.01", job.tables), job.output.but(path=target), **params)


@pytest.mark.parametrize("name", ["city_customers_json", "city_customers_avro", "city_customers_default_format"])
def test_a_second_run_replaces_the_first(spark, data_dir, scratch, name):
    assert run(spark, data_dir, name, f"{scratch}/out", city="Caguas").count()
    again = run(spark, data_dir, name, f"{scratch}/out", city="Brownsville")
    assert {row.customer_city for row in again.collect()} == {"Brownsville"}


def test_products_above_price_are_not_compressed(spark, data_dir, scratch):
    run(spark, data_dir, "products_above_price", f"{scratch}/out")
    files = list(Path(scratch, "out").glob("part-*"))
    codecs = {pq.ParquetFile(file).metadata.row_group(0).column(0).compression for file in files}
    assert codecs == {"UNCOMPRESSED"}


def test_the_default_format_is_parquet(spark, data_dir, scratch):
    run(spark, data_dir, "city_customers_default_format", f"{scratch}/out", city="Caguas")
    files = list(Path(scratch, "out").glob("part-*"))
    assert files and sum(pq.ParquetFile(file).metadata.num_rows for file in files)


@pytest.mark.parametrize("name", ["orders_per_customer", "repeat_customers"])
def test_customers_are_written_in_order_of_their_count(spark, data_dir, scratch, name):
    run(spark, data_dir, name, f"{scratch}/out")
    lines = [line for file in sorted(Path(scratch, "out").glob("part-*")) for line in file.read_text().splitlines()]
    counts = [json.loads(line)["count"] for line in lines]
    assert len(set(counts)) > 1 and counts == sorted(counts)
