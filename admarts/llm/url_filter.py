"""Judges urls by host and path rules, with a sorted sweep instead of a join on every prefix.

A host is turned round (``www.example.com`` becomes ``com.example.www.``), so
that a rule's host and all its subdomains are one interval of the sorted keys.
Urls and rules are cut into ranges of keys with about equally many urls; a key
that fills several ranges is spread over all of them. A rule goes to each range
that its interval meets. In each range a sweep in key order keeps the stack of
rules whose intervals are open, which are the nested hosts around the url, and
looks the url's path up there. The longest fitting rule wins.

A rule (host, path, verdict) fits its host and subdomains if the url's path
starts with the rule's. Of equal rules with two verdicts the one last in
alphabetical order holds, so "block" goes before "allow". Rules without a host
fit nothing. A NULL url, or one without "://", has an empty host and path.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

LAST = "\U0010ffff"
RANGES_PER_PARTITION = 4
SAMPLED_PER_RANGE = 30


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def turned(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path; both are empty for a url without "://"."""
    rest = F.when(url.contains("://"), F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return lower_ascii(F.coalesce(host, F.lit(""))), F.coalesce(path, F.lit(""))


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of range and key, rules before urls; gives the urls with their rules."""
    stack, at = [], None  # of (key, rules by path, lengths of those paths from the longest)
    for batch in batches:
        urls, found = [], []
        for row, (part, key, is_url, host, path, verdict) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:6]))):
            if part != at:
                stack, at = [], part
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, []))
                rules, lengths = stack[-1][1:]
                rules[path] = (host + path, verdict)
                if len(path) not in lengths:
                    lengths.append(len(path))
                    lengths.sort(reverse=True)
                continue
            fits = (rules[path[:n]] for _, rules, lengths in reversed(stack) for n in lengths if path[:n] in rules)
            urls.append(row)
            found.append(max(fits, key=lambda rule: len(rule[0]), default=(None, None)))
        kept = batch.take(pa.array(urls, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [kept.column(6), kept.column(3), kept.column(4), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.string())],
            ["page_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url)."""
    host, path = split_url(F.col("url").cast("string"))
    urls = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"), F.xxhash64("page_id", "url").alias("deal"))
    urls = urls.withColumn("key", turned(F.col("host")))
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = partitions * RANGES_PER_PARTITION
    sample = sorted(row[0] for row in urls.orderBy("deal").limit(ranges * SAMPLED_PER_RANGE).select("key").collect())
    bounds = np.array([sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else [], object)

    @F.pandas_udf("int")
    def below(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(object), side="left"))

    @F.pandas_udf("int")
    def up_to(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(object), side="right"))

    first, last = below("key"), up_to("key")
    dealt = urls.withColumns({"first": first, "last": last}).select(
        (F.col("first") + F.pmod("deal", F.col("last") - F.col("first") + 1)).cast("int").alias("part"),
        "key", F.lit(True).alias("is_url"), "host", "path", F.lit(None).cast("string").alias("verdict"), "page_id")
    known = rules.where("host != ''").groupBy(lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path")).agg(F.max("verdict").alias("verdict"))
    known = known.withColumn("key", turned(F.col("host"))).withColumn("end", F.concat("key", F.lit(LAST)))
    copied = known.withColumns({"first": below("key"), "last": up_to("end")}).select(
        F.explode(F.sequence("first", "last")).alias("part"), "key", F.lit(False).alias("is_url"), "host", "path", "verdict", F.lit(None).cast("long").alias("page_id"))
    swept = dealt.union(copied).repartition(partitions, "part").sortWithinPartitions("part", "key", "is_url").mapInArrow(
        sweep, "page_id long, host string, path string, rule string, verdict string")
    return swept.withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
