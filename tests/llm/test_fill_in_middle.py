"""Fill-in-the-middle texts against a plain version, on small made-up rows."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from admarts.llm import fill_in_middle as fim

# Made-up rows: no text, markers in the text, code points outside the basic plane, parts of markers, a repeated row, no id.
TEXTS = [None, "", "a", "<", "one two", "S> x <P", "x <S> y", "<M>", "é ñandú 日本語 😀😀 end", "line\r\n\n\tnext\x00\x1f"]
ROWS = [(i, t) for i in range(1, 500, len(TEXTS)) for i, t in enumerate(TEXTS, i)] + [
    (5, "one two"), (None, "no id at all"), (1000, "word " * 30_000), (1001, "z" * 100_000)]


def plain_version(doc_id, text, seed=1):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in ROWS], "doc_id long, text string, output string, n int")


def test_equals_the_plain_version_and_round_trips(docs):
    out = fim.fill_in_middle(docs, F.col("text").alias("given")).withColumn("back", fim.restored()).collect()
    found = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in out]
    assert sorted(found, key=str) == sorted([(i, *plain_version(i, t)) for i, t in ROWS], key=str)
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert all(r.back == (r.given or "") for r in out)


def test_shares_and_seed_are_parameters(docs):
    assert {r.form for r in fim.fill_in_middle(docs, plain_percent=100).collect()} == {"plain"}
    assert {r.form for r in fim.fill_in_middle(docs, plain_percent=0, suffix_first_percent=100).collect()} == {"plain", "spm"}
    other = {(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in fim.fill_in_middle(docs, seed=2).collect()}
    assert other == {(i, *plain_version(i, t, seed=2)) for i, t in ROWS}


def test_empty_table(docs):
    assert fim.fill_in_middle(docs.limit(0)).withColumn("back", fim.restored()).count() == 0
