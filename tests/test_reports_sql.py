"""Every report and Parquet-input job equals its reference SQL evaluated by DuckDB over the
same tables."""

from __future__ import annotations

import pytest

from cartwright.plans import analyses, exports, loads, reference_sql, reports, visits
from tests.compare import assert_same_rows, duck


def _runner(name: str):
    for module in (reports, analyses, visits, exports, loads):
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(_runner(name)(spark, folder), duck(folder), reference_sql.load(name))
