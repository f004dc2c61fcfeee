"""The url model on hosts that it has not seen."""

from __future__ import annotations

import random

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from starmart.llm.url_filter import _LEXICAL, UrlModel, judge_urls, url_host, url_path, with_features


def _urls(spark, first, count, noise):
    """Made-up urls on hosts that occur once; those with many digits are
    blocked, but for a share of wrong labels."""
    chance, rows = random.Random(first), []
    for i in range(first, first + count):
        bad = chance.random() < 0.4
        page = "".join(chance.choice("0123456789" if bad else "abcdefgh") for _ in range(12))
        rows.append((f"https://site{i}.net/{page}", bad, bad != (chance.random() < noise)))
    urls = spark.createDataFrame(rows, "url string, truth boolean, blocked boolean")
    return urls.select("*", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))


def test_single_hosts_with_wrong_labels_do_not_mislead_the_model(spark):
    labelled, new = _urls(spark, 0, 3000, noise=0.2), _urls(spark, 10_000, 1000, noise=0.0)
    model = UrlModel.fit(labelled.drop("truth"), trees=10)
    found = model.verdicts(new).select("truth", (F.col("predicted") == "block").alias("found"))
    right = found.where("truth = found").count()

    lexical = VectorAssembler(inputCols=_LEXICAL, outputCol="features")
    rows = lexical.transform(with_features(labelled).withColumn("label", F.col("blocked").cast("double")))
    plain = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(rows)
    judged = plain.transform(lexical.transform(with_features(new)))
    plain_right = judged.where(F.col("prediction") == F.col("truth").cast("double")).count()
    assert right >= plain_right - 10
    assert right >= 950


def test_a_single_url_of_each_class_is_enough(spark):
    labelled = spark.createDataFrame(
        [("http://a.b/", "a.b", "/", True), ("http://c.d/x", "c.d", "/x", False), (None, "", "", None)],
        "url string, host string, path string, blocked boolean",
    )
    judged = UrlModel.fit(labelled, trees=2).verdicts(labelled)
    assert {r["predicted"] for r in judged.collect()} <= {"allow", "block"}


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(empty, []).collect() == []
