"""Zone-less times: results do not depend on the session time zone."""

from __future__ import annotations

from emporium.jobs import analytics, checks, silver
from tests.compare import data_dir

JOBS = [
    silver.clean_orders,
    silver.fact_orders,
    checks.negative_delivery_days,
    analytics.monthly_revenue,
    analytics.approx_delivery_days_quantiles,
    analytics.customer_cohort_retention,
]


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_results_ignore_the_session_time_zone(spark):
    src = data_dir("odd")
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = [_rows(job(spark, src)) for job in JOBS]
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        moved = [_rows(job(spark, src)) for job in JOBS]
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    for job, a, b in zip(JOBS, base, moved):
        assert a == b, job.__name__
