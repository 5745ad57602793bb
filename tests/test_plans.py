"""Physical plans stay on the JVM, never pair rows wholesale, and read only needed columns."""

import pytest

from cardlake import jobs

BATCH_JOBS = [
    "daily_store_prices", "first_printing_per_name", "reprint_counts", "card_catalog", "card_keyword_points",
    "power_creep_trend", "price_box_by_characteristic", "price_volatility_by_color", "volatility_outliers",
    "constraint_violations", "daily_ohlc", "price_change_alerts", "cross_store_spread", "foil_premium",
    "approx_price_quantiles", "stale_quotes", "rolling_7day_price", "price_source_reconciliation",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_scans_are_pruned(spark, sf0001):
    plan = plan_of(jobs.late_tick_report(spark, sf0001))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "quoted_at" in read and "received_at" in read and "price" not in read and "currency" not in read
