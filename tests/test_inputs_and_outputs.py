"""Positional column names, broken lines, and every job in every output format, on made-up rows."""

from __future__ import annotations

import pytest

from cartwright.plans.exports import JOBS
from cartwright.plans.loads import load_order_details_json
from cartwright.plans.registry import run_by_name, run_job_by_name
from cartwright.plans.reports import run_orders_unknown_customer
from cartwright.sinks.files import read_sequence_file, write_avro, write_json, write_parquet
from cartwright.sources.files import read_tables
from cartwright.streaming import ingest_order_feed
from tests.rows import customers, order_feed, orders


def positional(df):
    return df.toDF(*[f"_c{at}" for at in range(len(df.columns))])


def test_positional_names_give_the_same_rows(spark, scratch):
    for name, tables, write, kind in (("daily_pending_orders", {"shop_orders": orders(spark)}, write_parquet, "parquet"),
                                      ("inactive_customers", {"shop_orders": orders(spark), "customers": customers(spark)}, write_avro, "avro")):
        results = []
        for form in (positional, lambda df: df):
            folder = f"{scratch}/{name}-{len(results)}"
            for table, df in tables.items():
                write(form(df), f"{folder}/{table}")
            found = run_by_name(spark, name, {table: f"{folder}/{table}:{kind}" for table in tables}, f"{folder}/out")
            results.append(sorted(map(str, found.collect())))
        assert results[0] == results[1] != []


def test_a_broken_line_is_kept_by_batch_and_stream(spark, scratch):
    write_json(order_feed(spark), f"{scratch}/in/batch=0")
    broken = '{"order_id": 9, "order_date": "2014-0'  # cut off on purpose
    spark.createDataFrame([(broken,)], "value string").write.text(f"{scratch}/in/batch=1")
    assert load_order_details_json(spark, f"{scratch}/in/*", f"{scratch}/ok", f"{scratch}/bad").count() == 6
    for _ in range(2):
        assert ingest_order_feed(spark, f"{scratch}/in/*", f"{scratch}/stream", f"{scratch}/progress", f"{scratch}/rejects").count() == 6
    for folder in ("bad", "rejects"):
        kept = spark.read.parquet(f"{scratch}/{folder}")
        assert kept.count() == 4 and [row.broken_line for row in kept.filter("broken_line is not null").collect()] == [broken]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_every_job_runs_by_name(spark, data_dir, name):
    assert run_job_by_name(spark, f"{data_dir}/sf0.001", name).columns


@pytest.mark.parametrize("kind", ["parquet", "json", "csv", "avro", "xml", "text", "sequencefile", "default"])
def test_each_format_keeps_every_column(spark, data_dir, scratch, kind):
    for name in ("pending_orders_export", "city_customers_avro", "order_status_export"):
        tables = {table: f"{data_dir}/sf0.001/{table}.parquet:parquet" for table in JOBS[name].tables}
        found = run_by_name(spark, name, tables, f"{scratch}/{name}", output_format=kind)
        expected = run_by_name(spark, name, tables, f"{scratch}/{name}-usual")
        blank = lambda row: tuple(value or None for value in row)  # text has no empty strings
        assert sorted(map(str, map(blank, found.collect()))) == sorted(map(str, map(blank, expected.collect())))


def test_unsupported_settings_are_refused(spark, data_dir, scratch):
    tables = {table: f"{data_dir}/sf0.001/{table}.parquet:parquet" for table in ("order_items", "products")}
    with pytest.raises(ValueError, match="fixed layout"):
        run_by_name(spark, "product_revenue", tables, f"{scratch}/x", sep="|")
    with pytest.raises(ValueError, match="uncompressed"):
        run_by_name(spark, "product_revenue", tables, f"{scratch}/x", output_format="sequencefile", compression="gzip")


def test_text_is_the_same_in_every_session_zone(spark, scratch):
    found = []
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for own in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", own)
            write_parquet(orders(spark).limit(3), f"{scratch}/{own[:3]}") if own == "UTC" else None
            for kind in ("text", "sequencefile"):
                run_by_name(spark, "pending_orders_export", {"shop_orders": f"{scratch}/UTC:parquet"}, f"{scratch}/{own[:3]}-{kind}",
                            output_format=kind)
            found.append((sorted(spark.read.text(f"{scratch}/{own[:3]}-text").collect()),
                          sorted(read_sequence_file(spark, f"{scratch}/{own[:3]}-sequencefile").collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]


def test_a_hot_customer_is_split_over_tasks(spark, scratch):
    """The anti join's larger side is dealt out further where one key holds most rows."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1"}
    spark.range(60_000).selectExpr("id order_id", "timestamp_seconds(id) order_date", "if(id % 3 = 0, id, 7) order_customer_id",
                                   "cast(id as string) order_status").repartition(12).write.parquet(f"{scratch}/shop_orders.parquet")
    customers(spark).write.parquet(f"{scratch}/customers.parquet")
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = run_orders_unknown_customer(spark, scratch)
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert read_tables(spark, scratch, "customers")[0].columns
