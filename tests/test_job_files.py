"""Jobs end to end on small tables: inputs written in the job's input form, outputs checked
file by file (codec magic bytes, file count, header, tags, folders) and by reading them back."""

from __future__ import annotations

import glob
import os
import uuid

import pyarrow.parquet as pq
import pytest

from cartwright.plans.exports import JOBS, run_job, sales_facts
from cartwright.plans.io import Input
from cartwright.sinks import files as sinks
from tests.rows import categories, customers, departments, order_items, orders, products


def parts(folder: str) -> list[str]:
    return sorted(p for p in glob.glob(f"{folder}/**/part-*", recursive=True) if not p.endswith(".crc"))


def head(path: str, n: int = 4) -> bytes:
    with open(path, "rb") as f:
        return f.read(n)


def run(spark, name, inputs, target, **params):
    return run_job(spark, name, inputs, JOBS[name].output.but(path=target), **params)


def test_single_gzip_text_file_in_price_order(spark, scratch):
    src = f"{scratch}/products"
    sinks.write_parquet(products(spark), src)
    out = run(spark, "max_price_per_category", {"products": Input(src)}, f"{scratch}/out")
    files = parts(f"{scratch}/out")
    assert len(files) == 1 and files[0].endswith(".gz") and head(files[0], 2) == b"\x1f\x8b"
    lines = [r.value for r in spark.read.text(files[0]).collect()]
    assert lines == ["1|150.00", "|20.00", "99|5.00", "2|"]
    assert out.count() == 4


def test_bzip2_tab_separated_names_from_avro(spark, scratch):
    src = f"{scratch}/customers-avro"
    sinks.write_avro(customers(spark), src)
    assert head(parts(src)[0]) == b"Obj\x01"
    run(spark, "customer_short_names", {"customers": Input(src, "avro")}, f"{scratch}/out")
    files = [p for p in parts(f"{scratch}/out") if os.path.getsize(p) > 14]
    assert files and all(p.endswith(".bz2") and head(p, 3) == b"BZh" for p in files)
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert "21\tAnd\tSmith" in lines and "111\tMar\tJons" in lines and "5\tAl\tO" in lines and "6\tAld\t" in lines
    assert "113\t\tLi" in lines


def test_deflate_avro_of_one_city_from_export_lines(spark, scratch):
    src = f"{scratch}/lines"
    good = "5\tAl\tO\tX\tX\t3 Main St\tCaguas\tPR\t00725"
    # Made-up export lines: a record, a repeat, a near-miss city and a truncated line.
    spark.createDataFrame([(good,), (good + "\r",), ("6\tAl\tO\tX\tX\tS\tCaguas \tPR\t00725",), ("7\tA\tB",)],
                          "value string").write.text(src)
    out = run(spark, "city_customers_avro", {"customers": Input(src, "lines", sep="\t")}, f"{scratch}/out")
    files = parts(f"{scratch}/out")
    assert all(head(p) == b"Obj\x01" for p in files)
    assert any(b"deflate" in open(p, "rb").read(2000) for p in files)
    assert [(r.customer_id, r.customer_zipcode) for r in out.collect()] == [(5, "00725"), (5, "00725")]


def test_csv_with_header_in_each_file(spark, scratch):
    inputs = {}
    for name, df in (("order_items", order_items(spark)), ("shop_orders", orders(spark)), ("customers", customers(spark))):
        sinks.write_csv(df.repartition(2), f"{scratch}/{name}", sep="\t")
        inputs[name] = Input(f"{scratch}/{name}", "csv", sep="\t")
    out = run(spark, "high_value_customers", inputs, f"{scratch}/out")
    for p in parts(f"{scratch}/out"):
        if os.path.getsize(p):
            assert open(p).readline().rstrip("\n") == "fname,lname,city,price"
    assert sorted(r.price for r in out.collect()) == sorted([__import__("decimal").Decimal("410.00"),
                                                             __import__("decimal").Decimal("600.00")])


def test_xml_root_and_row_tags_and_exact_round_trip(spark, scratch):
    src = f"{scratch}/customers-xml"
    sinks.write_xml(customers(spark), src, "customers", "customer")
    text = open(parts(src)[0], encoding="utf-8").read()
    assert "<customers>" in text and "<customer>" in text
    back = run(spark, "export_customers_xml", {"customers": Input(src, "xml", row_tag="customer")}, f"{scratch}/out")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, customers(spark).collect()), key=repr)
    codes = run(spark, "customer_name_codes", {"customers": Input(src, "xml", row_tag="customer")}, f"{scratch}/codes")
    out_text = "".join(open(p, encoding="utf-8").read() for p in parts(f"{scratch}/codes"))
    assert "<persons>" in out_text and "<person>" in out_text
    assert sorted(r.new_col for r in codes.collect()) == sorted(
        ["Ric:Pl", "Ric:Sm", "Al:O", "Ald:", "And:Sm", "Mar:Jo", " Ma:Ñú", ":Li"])


def test_partition_folders_per_state(spark, scratch):
    src = f"{scratch}/customers"
    sinks.write_parquet(customers(spark).repartition(4), src)
    back = run(spark, "customers_partitioned_by_state", {"customers": Input(src)}, f"{scratch}/out")
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/out/customer_state=*"))
    assert folders == ["customer_state=CA", "customer_state=IL", "customer_state=PR", "customer_state=TX",
                       "customer_state=__HIVE_DEFAULT_PARTITION__"]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, customers(spark).collect()), key=repr)
    assert spark.read.parquet(f"{scratch}/out/customer_state=IL").count() == 2
    # Rows are grouped by state before the write: one file per folder, not one per input task.
    assert all(len([p for p in parts(f) if p.endswith(".parquet")]) == 1
               for f in glob.glob(f"{scratch}/out/customer_state=*"))


def test_sales_facts_remove_copies_where_lines_meet_orders(spark):
    lines = order_items(spark)
    facts = sales_facts(lines.union(lines), orders(spark), customers(spark), products(spark), categories(spark), departments(spark))
    assert facts.count() == facts.select("order_item_id").distinct().count() == lines.select("order_item_id").distinct().count()
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" in plan and "hashpartitioning(order_item_id" not in plan


def test_gzip_parquet_and_fail_if_exists(spark, scratch):
    src = f"{scratch}/orders-csv"
    sinks.write_csv(orders(spark), src)
    target = f"{scratch}/out"
    out = run(spark, "order_status_export", {"shop_orders": Input(src, "csv")}, target)
    assert out.count() == 11
    files = [p for p in parts(target) if p.endswith(".parquet")]
    assert files and all(pq.ParquetFile(p).metadata.row_group(0).column(0).compression == "GZIP"
                         for p in files if pq.ParquetFile(p).metadata.num_rows)
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        run(spark, "order_status_export", {"shop_orders": Input(src, "csv")}, target)
    assert sorted(os.listdir(target)) == before


def test_csv_keeps_dirty_values_nulls_and_empty_strings_apart(spark, scratch):
    src = f"{scratch}/products-csv"
    sinks.write_csv(products(spark), src)
    table = f"replica_{uuid.uuid4().hex[:8]}"
    back = run(spark, "register_product_replica", {"products": Input(src, "csv")}, table)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, products(spark).collect()), key=repr)
    assert spark.table(table).where("product_description = ''").count() == 5
    src2 = f"{scratch}/orders-csv"
    sinks.write_csv(orders(spark), src2)
    status = run(spark, "order_status_export", {"shop_orders": Input(src2, "csv")}, f"{scratch}/status")
    assert sorted(r.order_status or "<null>" for r in status.collect()).count("PENDING_PAYMENT ") == 1


def test_sequence_file(spark, scratch):
    src = f"{scratch}/orders"
    sinks.write_parquet(orders(spark), src)
    out = run(spark, "orders_sequencefile", {"shop_orders": Input(src)}, f"{scratch}/out")
    assert all(head(p, 3) == b"SEQ" for p in parts(f"{scratch}/out"))
    got = dict((r.key, r.value) for r in out.collect())
    assert got["8"] == "8|2014-03-10 00:00:00||COMPLETE" and got["11"] == "11|2014-02-28 23:59:59|6|"


def test_a_second_sequence_file_replaces_the_first_only_if_asked(spark, scratch):
    sinks.write_sequence_file(orders(spark).repartition(5), f"{scratch}/out", mode="errorifexists")
    with pytest.raises(Exception, match="already exists"):
        sinks.write_sequence_file(orders(spark), f"{scratch}/out", mode="errorifexists")
    assert sinks.read_sequence_file(spark, f"{scratch}/out").count() == 11
    sinks.write_sequence_file(orders(spark).where("order_id = 8"), f"{scratch}/out")
    assert [row.key for row in sinks.read_sequence_file(spark, f"{scratch}/out").collect()] == ["8"]
    with pytest.raises(Exception, match="already exists"):
        sinks.write_sequence_file(orders(spark), f"{scratch}/out", mode="errorifexists")


def test_deflate_tab_separated_counts(spark, scratch):
    inputs = {}
    for name, df in (("shop_orders", orders(spark)), ("order_items", order_items(spark)), ("customers", customers(spark))):
        sinks.write_csv(df, f"{scratch}/{name}")
        inputs[name] = Input(f"{scratch}/{name}", "csv")
    out = run(spark, "large_orders_per_city", inputs, f"{scratch}/out")
    assert all(p.endswith(".deflate") for p in parts(f"{scratch}/out"))
    assert [tuple(r) for r in out.collect()] == [("Chicago", 2)]


def test_catalog_table_jobs_fail_when_the_table_exists(spark, scratch):
    src = f"{scratch}/customers-psv"
    sinks.write_csv(customers(spark), src, sep="|")
    table = f"customer_m_{uuid.uuid4().hex[:8]}"
    out = run(spark, "customers_per_state", {"customers": Input(src, "csv", sep="|")}, table)
    assert [tuple(r) for r in out.collect()] == [("TX", 1)]
    location = [r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r.col_name == "Location"][0]
    files = [p for p in parts(location.removeprefix("file:")) if p.endswith(".parquet")]
    assert files and all(".gz." in p and pq.ParquetFile(p).metadata.row_group(0).column(0).compression == "GZIP"
                         for p in files)
    with pytest.raises(Exception):
        run(spark, "customers_per_state", {"customers": Input(src, "csv", sep="|")}, table)


def test_partitioned_catalog_table(spark, scratch):
    inputs = {}
    for name, df in (("shop_orders", orders(spark)), ("customers", customers(spark))):
        sinks.write_avro(df, f"{scratch}/{name}")
        inputs[name] = Input(f"{scratch}/{name}", "avro")
    table = f"customer_order_{uuid.uuid4().hex[:8]}"
    out = run(spark, "yearly_customer_orders", inputs, table, year=2013)
    assert [tuple(r) for r in out.collect()] == [("Rich", "Smith", 2, "IL")]
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()] == ["customer_state=IL"]


def test_ordered_text_lines(spark, scratch):
    table = f"customers_hive_{uuid.uuid4().hex[:8]}"
    sinks.save_table(customers(spark), table)
    run(spark, "customers_named_like", {"customers": Input(table, "table")}, f"{scratch}/out", text="Ri")
    lines = [r.value for p in parts(f"{scratch}/out") for r in spark.read.text(p).collect()]
    assert lines == ["Rich\tSmith:Chicago", "Richard\tPlaza:Francisco"]


def test_json_outputs(spark, scratch):
    src = f"{scratch}/orders"
    sinks.write_parquet(orders(spark), src)
    run(spark, "pending_orders_export", {"shop_orders": Input(src)}, f"{scratch}/pending")
    files = [p for p in parts(f"{scratch}/pending") if p.endswith(".json.gz")]
    assert files and all(head(p, 2) == b"\x1f\x8b" for p in files)
    run(spark, "daily_pending_orders_by_date", {"shop_orders": Input(src)}, f"{scratch}/daily")
    text = sorted(r.value for r in spark.read.text(f"{scratch}/daily").collect())
    assert text == ['{"order_date":"2014-03-01","count":1}', '{"order_date":"2014-03-31","count":1}']


def test_delimited_and_single_file_helpers(spark, scratch):
    from pyspark.sql import functions as F

    sinks.write_delimited_text(orders(spark).select("order_id", "order_customer_id", "order_status"),
                               f"{scratch}/lines", sep="|", null_token="\\N")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/lines").collect())
    assert "8|\\N|COMPLETE" in lines and "11|6|\\N" in lines
    df = orders(spark).select(F.col("order_id").cast("string").alias("value"), "order_id")
    sinks.write_single_text_file(df, f"{scratch}/one", [F.col("order_id").desc()], compression="gzip")
    files = parts(f"{scratch}/one")
    assert len(files) == 1 and head(files[0], 2) == b"\x1f\x8b"
    assert [r.value for r in spark.read.text(files[0]).collect()] == [str(i) for i in range(11, 0, -1)]
