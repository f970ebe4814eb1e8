import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tests.oracle import duck, duck_rows

FORMAT_OF = """
  coalesce((SELECT any_value(f.adv_format1) FROM adv_format_mapping f
            WHERE f.pad_id = i.pad_id AND f.block_id = i.block_id), 'no data')
"""


def _strata_sizes(d):
    return {
        (r[0], r[1]): r[2]
        for r in duck_rows(duck(d), f"""
          SELECT CAST(date_trunc('month', date) AS DATE), {FORMAT_OF} AS format, count(*)
          FROM impressions_report i GROUP BY ALL""")
    }


def test_sample_is_uniform_and_keeps_repeats(spark):
    # 60 rows made up for the test in each of 120 strata; the row with id 0 occurs 3 times. One more stratum is small.
    from admarts.operators.sampling import stratified_sample

    draws = 120
    rows = [(i, f"s{d}") for d in range(draws) for i in (0, 0, *range(58))] + [(100 + i, "t") for i in range(4)]
    table = spark.createDataFrame(rows, "id long, stratum string")
    got = sorted(stratified_sample(table.repartition(3), ["stratum"], 5, 1).collect())
    # the same rows stored otherwise give the same sample
    assert got == sorted(stratified_sample(table.orderBy(F.desc("id")).repartition(7), ["stratum"], 5, 1).collect())
    sizes = Counter(r.stratum for r in got)
    assert sizes.pop("t") == 4 and set(sizes.values()) == {5} and len(sizes) == draws
    hits = Counter(r.id for r in got)
    # each of the 60 candidates is drawn with chance 5/60, 10 times in 120 draws;
    # the three copies of id 0 together about 30 times
    singles = [hits[i] for i in range(1, 58)]
    assert min(singles) >= 1 and max(singles) <= 25
    assert 15 <= hits[0] <= 50
