"""Every job that has reference SQL, against DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from bazaarlens.plans import exploration, files, insights, marketplace, reviews, streams
from bazaarlens.plans.reference_sql import available, reference_sql
from conftest import data_root
from oracle import assert_same, duck

MODULES = (marketplace, exploration, reviews, streams, files, insights)
COVERED_ELSEWHERE = {
    "enriched_wide_fact", "order_delivery_durations", "seller_order_summary", "seller_scorecard",
    "seller_scorecard_basic", "seller_annual_revenue", "revenue_band_summary",
    "seller_revenue_ranking", "revenue_band_share", "seller_band_share", "freight_ratio_audit",
}
JOBS = [n for n in available() if n not in COVERED_ELSEWHERE and n != "wide_order_fact"]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, tables_dir, name):
    df = job(name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), reference_sql(name))
