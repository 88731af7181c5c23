"""Each wide-table job against its reference SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from bazaarlens.operators.scorecard import seller_grain
from bazaarlens.plans import marketplace as jobs
from conftest import data_root

JOBS = [
    "wide_order_fact", "enriched_wide_fact", "order_delivery_durations",
    "seller_order_summary", "seller_scorecard", "seller_scorecard_basic",
    "seller_annual_revenue", "revenue_band_summary", "seller_revenue_ranking",
    "revenue_band_share", "seller_band_share", "freight_ratio_audit",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    return os.path.join(data_root(), request.param)


def test_entry_band_summary_partitions_sellers(spark, tiny_dir):
    bands = jobs.revenue_band_summary(spark, tiny_dir).collect()
    sellers = jobs.seller_annual_revenue(spark, tiny_dir).count()
    assert sum(r.seller_count for r in bands) == sellers
    assert all((r.band_no is None) == (r.band is None) for r in bands)


def test_wide_rows_are_reduced_without_sorting(spark, tiny_dir):
    grain = seller_grain(jobs.enriched_table(spark, tiny_dir))
    plan = grain._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
