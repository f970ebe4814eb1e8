"""Corpus jobs over the tables of a source folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from admarts.llm import fill_in_middle, fingerprints, jaccard_join, language, lm_scores, packing, quality, quality_classifier, secret_scan, sentence_pieces, token_files, url_filter
from admarts.session import fresh_location


def let_workers_import(spark: SparkSession) -> None:
    """Names this package's folder to Python workers, for sessions started elsewhere without installing it."""
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    let_workers_import(spark)
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's token ids lie in training sequences of 4096, with checksums of the ids there."""
    return packing.describe(packing.pack_documents(documents(spark, source_dir), keep_ids=True))


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as bit-packed token ids and reports what the files hold."""
    path = fresh_location(spark, "token_ids")
    token_files.write_token_files(documents(spark, source_dir), path)
    return token_files.read_token_files(spark, path)


def held_out_share(parts: int, part: int) -> Column:
    """True for the documents that a model doesn't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, source_dir)
    held_out = held_out_share(4, 2)
    return language.identify(docs, language.train(docs.where(~held_out)), held_out.alias("held_out"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether to keep it."""
    docs = documents(spark, source_dir)
    trusted = quality.trusted_ids(spark.read.parquet(f"{source_dir}/labels.parquet"))
    return quality.assess(docs, quality.bucket_weights(docs, trusted))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts by known form, a digest of those spans, and all spans."""
    listed = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    known = "filter(spans, s -> s.kind != 'random')"
    return secret_scan.find_secrets(documents(spark, source_dir)).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(F.expr(listed.format(known)), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the smallest doc_id among its near duplicates and theirs."""
    return jaccard_join.near_duplicates(documents(spark, source_dir))


# (host, path, verdict); of the rules that fit a url the longest holds.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to crawl each page by its url."""
    let_workers_import(spark)
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return url_filter.judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def edit_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """How alike the fingerprints of each document, of an edited version and of the next document are."""
    return fingerprints.compare_edits(documents(spark, source_dir))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable each document is to word frequencies and to a language model of the others."""
    return lm_scores.score_texts(documents(spark, source_dir), held_out_share(5, 1))


def piece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The subword ids of every document, with a check that they decode to its text."""
    return sentence_pieces.encode_pieces(documents(spark, source_dir))


def fill_in_middle_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the new and of the rebuilt text."""
    return fill_in_middle.fill_in_middle(documents(spark, source_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How good every document is, learned from trusted and unlabelled ones among four fifths of them."""
    learn_from = ~held_out_share(5, 0)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return quality_classifier.classify(documents(spark, source_dir), labels, quality.trusted_ids(labels.where(learn_from)), learn_from)
