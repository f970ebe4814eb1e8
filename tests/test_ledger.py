"""Ledger intake on made-up lines, and its laws on the sample tables."""

import os
import re
from collections import Counter
from decimal import Decimal

import pytest

from admarts import schemas
from admarts.plans import ledger as jobs
from admarts.sources import load_sources, read_table
from tests import cases
from tests.conftest import data_dir


def test_keys_are_repaired_or_set_aside(spark):
    # made-up lines: id, format, net, amount, and what becomes of them
    lines = [("10", "BAN", 8, 10, "ok", None), (" 10", "ban ", 8, 10, "repaired", None), ("RK-20\t", "VID", -8, -10, "repaired", None),
             ("rk-10", "BAN", 8, 10, "quarantined", "unknown_campaign"), ("010", "XXX", None, 10, "quarantined", "unknown_campaign"),
             ("10", "XXX", None, 10, "quarantined", "unknown_format"), ("10", "vid", None, 10, "quarantined", "missing_amount"), ("10", "BAN", 8, 10, "ok", None)]
    payments = cases.payments(spark, *(line[:4] for line in lines))
    impressions = cases.table(spark, schemas.IMPRESSIONS_REPORT, "flight_id", (10,), (10,), (20,), (None,))
    got = jobs.check_lines(payments, impressions, cases.formats(spark)).collect()
    money = lambda x: None if x is None else Decimal(x)
    assert Counter((r.id_im, r.number1, r.gross_revenue, r.amount, r.status, r.reason) for r in got) == Counter(
        (i, f, money(net), money(amount), status, reason) for i, f, net, amount, status, reason in lines)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_line_comes_out_once_and_clean_lines_pass_again(spark, scratch, scale):
    src, path = load_sources(spark, data_dir(scale)), os.path.join(scratch, "ledger")
    checked = jobs.take_in_ledger(src.payments, src.impressions, src.formats, path)
    lines = Counter(map(tuple, src.payments.collect()))
    assert Counter(tuple(r)[:8] for r in checked.collect()) == lines
    campaigns = {str(r[0]) for r in src.impressions.select("flight_id").distinct().collect()}
    for r in checked.collect():
        assert r.id_clean == re.sub("^RK-", "", r.id_im.strip()) and r.number_clean == r.number1.strip().upper()
        assert (r.reason == "unknown_campaign") == (r.id_clean not in campaigns)
    usable, aside = read_table(spark, path, "payment"), spark.read.parquet(f"{path}/quarantine.parquet")
    assert usable.count() + aside.count() == sum(lines.values()) and aside.where("reason IS NULL").count() == 0
    again = jobs.check_lines(usable, src.impressions, src.formats)
    assert {r.status for r in again.select("status").distinct().collect()} == {"ok"}
    assert checked.where("status = 'repaired'").count() > 0
    # a second delivery of lines is added to the tables
    jobs.take_in_ledger(src.payments.limit(5), src.impressions, src.formats, path)
    assert spark.read.parquet(f"{path}/checked.parquet").count() == sum(lines.values()) + 5
