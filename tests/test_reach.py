"""Apps of any period from daily sketches, against exact counts."""

import datetime as dt

import pytest

from admarts.operators import reach


def test_unknown_empty_and_repeated_apps(spark):
    day, other = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    made = [(day, "A", None), (day, "B", ""), (day, "B", "x"), (other, "B", "x"), (other, "B", "X"), (other, "B", "x ")]
    rows = spark.createDataFrame(made * 2, "date date, format string, app_id string")
    out = reach.apps_by_period(reach.daily_app_sketches(rows), "2024-01-02", "2024-01-02").collect()
    assert {(r.grain, r.format): r.apps_estimate for r in out} == {
        ("week", "A"): 0, ("week", "B"): 4, ("week", None): 4, ("month", "A"): 0, ("month", "B"): 4, ("month", None): 4, ("period", "B"): 3, ("period", None): 3}
