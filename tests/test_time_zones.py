"""Calendar reports do not depend on the session time zone."""

from __future__ import annotations

import pytest

from tests.conftest import norm_rows
from tillroll import jobs

CALENDAR_JOBS = ["monthly_revenue", "store_daily_sales", "customer_cohorts", "new_vs_returning",
                 "late_arrivals", "refunds_by_store", "load_orders"]


@pytest.mark.parametrize("name", CALENDAR_JOBS)
def test_same_result_in_any_session_time_zone(spark, sf0001, name):
    def run(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = getattr(jobs, name)(spark, sf0001)
            # Timestamps travel as epoch microseconds, so the comparison is by instant.
            cols = [f"unix_micros({c})" if t == "timestamp" else c for c, t in df.dtypes]
            return norm_rows(df.selectExpr(*cols).collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    assert run("UTC") == run("Pacific/Kiritimati") == run("America/Los_Angeles")
