"""Dashboard metrics on rows made up for the test, with sums, ratios and periods worked out by hand.

2024-01-29 is a Monday; its week reaches into February.
"""

from admarts import schemas
from admarts.operators import metrics
from tests import cases

N = None


def check(df, columns, want):
    got = df.select(*columns).collect()
    got = {(r[0], r[1].strftime("%m-%d"), *r[2 : len(r) - len(next(iter(want.values())))]): tuple(r)[-len(next(iter(want.values()))):] for r in got}
    assert got.keys() == want.keys()
    for key, values in want.items():
        cases.same([got[key]], [values])


def traffic(spark):
    return cases.table(spark, schemas.TRAFFIC_MART, "date1 format eid22 requests im_imp clicks",
                       ("2024-01-31", "Banner", "M", 200, 100, 10), ("2024-01-31", "Banner", "M", 100, N, N), ("2024-02-01", "Banner", "M", 100, 100, N),
                       ("2024-02-05", "Banner", "M", N, 50, 5), ("2024-02-05", "Audio", "M", 40, N, N))


def test_fill_rate(spark):
    check(metrics.kpi_fill_rate(traffic(spark)), ["grain", "period_start", "format", "requests", "impressions", "fill_rate"], {
        ("day", "01-31", "Banner"): (300, 100, 1 / 3), ("day", "02-01", "Banner"): (100, 100, 1), ("day", "02-05", "Banner"): (0, 50, N), ("day", "02-05", "Audio"): (40, 0, 0),
        ("week", "01-29", "Banner"): (400, 200, 0.5), ("week", "02-05", "Banner"): (0, 50, N), ("week", "02-05", "Audio"): (40, 0, 0),
        ("month", "01-01", "Banner"): (300, 100, 1 / 3), ("month", "02-01", "Banner"): (100, 150, 1.5), ("month", "02-01", "Audio"): (40, 0, 0)})


def test_click_through_rate(spark):
    check(metrics.kpi_ctr(traffic(spark)), ["grain", "period_start", "format", "clicks", "impressions", "ctr"], {
        ("day", "01-31", "Banner"): (10, 100, 0.1), ("day", "02-01", "Banner"): (0, 100, 0), ("day", "02-05", "Banner"): (5, 50, 0.1), ("day", "02-05", "Audio"): (0, 0, N),
        ("week", "01-29", "Banner"): (10, 200, 0.05), ("week", "02-05", "Banner"): (5, 50, 0.1), ("week", "02-05", "Audio"): (0, 0, N),
        ("month", "01-01", "Banner"): (10, 100, 0.1), ("month", "02-01", "Banner"): (5, 150, 1 / 30), ("month", "02-01", "Audio"): (0, 0, N)})


def money(spark):
    return cases.table(spark, schemas.REVENUE_MART, "date format tru_imp impressions revenue revenue_f revenue_ff gross gross_f gross_ff",
                       ("2024-01-31", "Banner", 1000, 10, 4.0, N, 4.0, 5.0, N, 5.0), ("2024-01-31", "Banner", 1000, 10, N, N, N, N, N, N),
                       ("2024-02-01", "Banner", 500, 10, N, 6.0, 6.0, N, 9.0, 9.0), ("2024-02-05", "Audio", N, N, N, 1.0, 1.0, N, 2.0, 2.0))


def test_revenue_per_thousand_impressions(spark):
    """Raw impressions divide, not billable units."""
    check(metrics.kpi_cpm(money(spark)), ["grain", "period_start", "format", "revenue_ff", "impressions", "cpm"], {
        ("day", "01-31", "Banner"): (4, 2000, 2), ("day", "02-01", "Banner"): (6, 500, 12), ("day", "02-05", "Audio"): (1, 0, N),
        ("week", "01-29", "Banner"): (10, 2500, 4), ("week", "02-05", "Audio"): (1, 0, N),
        ("month", "01-01", "Banner"): (4, 2000, 2), ("month", "02-01", "Banner"): (6, 500, 12), ("month", "02-01", "Audio"): (1, 0, N)})


def test_revenue_series(spark):
    check(metrics.kpi_revenue_series(money(spark)), ["grain", "period_start", "format", "revenue", "revenue_f", "revenue_ff", "gross", "gross_f", "gross_ff"], {
        ("day", "01-31", "Banner"): (4, N, 4, 5, N, 5), ("day", "02-01", "Banner"): (N, 6, 6, N, 9, 9), ("day", "02-05", "Audio"): (N, 1, 1, N, 2, 2),
        ("week", "01-29", "Banner"): (4, 6, 10, 5, 9, 14), ("week", "02-05", "Audio"): (N, 1, 1, N, 2, 2),
        ("month", "01-01", "Banner"): (4, N, 4, 5, N, 5), ("month", "02-01", "Banner"): (N, 6, 6, N, 9, 9), ("month", "02-01", "Audio"): (N, 1, 1, N, 2, 2)})


def test_frequency_takes_the_latest_reading_of_the_grain(spark):
    users = cases.table(spark, schemas.XAU_B2B2C, "server_received_date model active_users metric",
                        ("2024-01-31", "M", 50, "dau"), ("2024-02-01", "M", 0, "dau"), ("2024-01-30", "M", 10, "wau"), ("2024-02-02", "M", 80, "wau"),
                        ("2024-02-04", "M", N, "wau"), ("2024-02-06", "M", 999, "WAU"), ("2024-01-31", "M", 200, "mau"), ("2024-02-05", "M", 300, "mau"))
    check(metrics.kpi_frequency(traffic(spark), users), ["grain", "period_start", "model", "impressions", "users", "frequency"], {
        ("day", "01-31", "M"): (100, 50, 2), ("day", "02-01", "M"): (100, N, N), ("day", "02-05", "M"): (50, N, N),
        ("week", "01-29", "M"): (200, 80, 2.5), ("week", "02-05", "M"): (50, N, N),
        ("month", "01-01", "M"): (100, 200, 0.5), ("month", "02-01", "M"): (150, 300, 0.5)})
