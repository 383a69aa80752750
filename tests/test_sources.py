"""Readers apply the declared schema strictly unless asked to be lenient."""

from __future__ import annotations

import pytest

from cartwright.schemas import ORDERS
from cartwright.sources.files import conform, read_delimited


def test_malformed_record_stops_a_strict_read(spark, scratch):
    # Made-up order lines; the second has a non-numeric id.
    path = f"{scratch}/orders"
    spark.createDataFrame([("1,2014-03-01 00:00:00.0,21,COMPLETE",), ("x,2014-03-01 00:00:00.0,21,CLOSED",)],
                          "value string").write.text(path)
    with pytest.raises(Exception):
        read_delimited(spark, path, ORDERS).collect()
    lenient = read_delimited(spark, path, ORDERS, mode="DROPMALFORMED")
    assert [r.order_id for r in lenient.collect()] == [1]


def test_conform_selects_declared_columns_by_name(spark):
    df = spark.createDataFrame([("COMPLETE", 7, 5)], "ORDER_STATUS string, order_id int, extra int")
    with pytest.raises(ValueError, match="order_date, order_customer_id"):
        conform(df, ORDERS)
    out = conform(df, ORDERS, optional=("order_date", "order_customer_id"))
    assert out.columns == ["order_id", "order_date", "order_customer_id", "order_status"]
    assert [tuple(r) for r in out.collect()] == [(7, None, None, "COMPLETE")]
    assert dict(out.dtypes)["order_id"] == "bigint"
