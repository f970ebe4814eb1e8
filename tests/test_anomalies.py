import datetime as dt
import math

from admarts.operators.anomalies import fill_rate_anomalies
from admarts.plans import traffic
from tests.conftest import data_dir
from tests.oracle import spark_rows


def _brute(rows, history_days=28, threshold=3.0, floor=0.02, prior_days=7, prior=0.1):
    out = []
    for date, key, req, imp in rows:
        past = [(q, i / q) for d, k, q, i in rows if k == key and 1 <= (date - d).days <= history_days]
        if not past:
            continue
        w = sum(q for q, _ in past)
        mean = sum(q * f for q, f in past) / w
        var = max(0.0, sum(q * f * f for q, f in past) / w - mean * mean)
        weight = prior_days * max(0.0, 1 - len(past) / history_days)
        spread = (len(past) * var + weight * prior**2) / (len(past) + weight)
        rate = (mean * w + 1) / (w + 2)
        z = (imp / req - mean) / math.sqrt(max(spread, floor**2) + rate * (1 - rate) * (1 / req + 1 / w))
        if abs(z) > threshold:
            out.append((date, key, round(z, 6)))
    return sorted(out)


def test_flags_drops_against_brute_force(spark):
    # made-up daily traffic; placement 1 collapses on day 30, and so does the quiet placement 3
    start = dt.date(2024, 3, 1)
    rows = []
    for i in range(45):
        d = start + dt.timedelta(days=i)
        rows.append((d, 1, 1000, 500 if i != 30 else 50))
        rows.append((d, 2, 200 + (i % 3), 150 + (i % 5)))
        rows.append((d, 3, 40, 38 if i != 30 else 2))
        rows.append((d, 4, 1, i % 2))
    df = spark.createDataFrame(rows, "date date, pad_id long, requests long, impressions long")
    got = sorted((r[0], r[1], round(r[8], 6)) for r in spark_rows(fill_rate_anomalies(df, ["pad_id"])))
    assert got == _brute(rows)
    assert {(start + dt.timedelta(days=30), k) for k in (1, 3)} == {(d, k) for d, k, _ in got}


def test_flags_a_small_drop_of_a_busy_steady_placement(spark):
    # made-up daily traffic; the fill rate drops by 10 points on the last day
    start = dt.date(2024, 3, 1)
    rows = [(start + dt.timedelta(days=i), 1, 100_000, 80_000 if i < 30 else 70_000) for i in range(31)]
    df = spark.createDataFrame(rows, "date date, pad_id long, requests long, impressions long")
    assert [r[0] for r in spark_rows(fill_rate_anomalies(df, ["pad_id"]))] == [start + dt.timedelta(days=30)]


def test_runs_on_the_tables(spark):
    out = traffic.fill_rate_anomalies(spark, data_dir("sf0.01"))
    rows = spark_rows(out)
    assert rows and all(abs(r[9]) > 3.0 and r[8] >= 1 for r in rows)
