"""URL filtering by rules and gradient-boosted trees.

Rules name a host and a path prefix and decide every url they fit.  Urls that
no rule fits are judged by boosted trees over lexical features: length,
depth, digit share, character entropy, parameter count, and how often urls
with the same host suffix were blocked among the labelled ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LEXICAL = ["length", "depth", "host_labels", "digit_share", "entropy", "parameters", "hyphens"]


@dataclass(frozen=True)
class Rule:
    """Decides urls of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """The lower-cased (A-Z) host; empty for null or a url without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path up to a query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def host_suffix(host: Column) -> Column:
    """The last two labels of ``host``."""
    return F.substring_index(host, ".", -2)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _entropy(text: Column) -> Column:
    """Bits per character of ``text``."""
    size = F.greatest(F.char_length(text), F.lit(1)).cast("double")
    characters = F.array_distinct(F.split(text, ""))
    return F.aggregate(
        F.transform(characters, lambda c: (size - F.char_length(F.replace(text, c, F.lit("")))) / size),
        F.lit(0.0),
        lambda total, share: total - F.when(share > 0, share * F.log2(share)).otherwise(0.0),
    )


def with_features(urls: DataFrame) -> DataFrame:
    """Lexical features and the host suffix (last two labels) of ``urls``
    (url, host, path)."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))
    return urls.select(
        "*",
        F.char_length(url).cast("double").alias("length"),
        _count(F.col("path"), "/").alias("depth"),
        _count(F.col("host"), r"\.").alias("host_labels"),
        (_count(url, "[0-9]") / size).alias("digit_share"),
        _entropy(url).alias("entropy"),
        _count(url, r"[?&][^=&#]*=").alias("parameters"),
        _count(url, "-").alias("hyphens"),
        host_suffix(F.col("host")).alias("suffix"),
    )


def _half(url: Column) -> Column:
    """Which half of the urls, 0 or 1, ``url`` belongs to."""
    return F.pmod(F.xxhash64(url), F.lit(2))


def _suffix_counts(labelled: DataFrame) -> DataFrame:
    """Distinct urls and blocked ones per host suffix, for either half of the
    urls: suffix, urls0, blocked0, urls1, blocked1."""
    url = labelled.groupBy("url", host_suffix(F.col("host")).alias("suffix")).agg(F.max("blocked").cast("double").alias("label"))
    own = [F.when(_half(F.col("url")) == half, F.col("label")) for half in (0, 1)]
    return url.groupBy("suffix").agg(
        *[F.count(label).alias(f"urls{half}") for half, label in enumerate(own)],
        *[F.coalesce(F.sum(label), F.lit(0.0)).alias(f"blocked{half}") for half, label in enumerate(own)],
    )


def _suffix_rates(counts: DataFrame, urls: Column, blocked: Column, block_share: float) -> DataFrame:
    """The share of blocked urls per suffix, drawn towards ``block_share``
    where few are known, and how many are known."""
    rate = (blocked + 5 * block_share) / (urls + 5)
    return counts.select("suffix", rate.alias("suffix_rate"), F.log1p(urls).alias("suffix_seen"))


class UrlModel:
    """Boosted trees and suffix statistics fitted to labelled urls."""

    def __init__(self, suffixes: DataFrame, block_share: float, trees=None):
        self.suffixes, self.block_share, self.trees = suffixes, block_share, trees

    @staticmethod
    def vectors(featured: DataFrame, suffixes: DataFrame, block_share: float) -> DataFrame:
        known = featured.join(suffixes, "suffix", "left").withColumns(
            {"suffix_rate": F.coalesce("suffix_rate", F.lit(block_share)), "suffix_seen": F.coalesce("suffix_seen", F.lit(0.0))}
        )
        return VectorAssembler(inputCols=[*_LEXICAL, "suffix_rate", "suffix_seen"], outputCol="features").transform(known)

    @classmethod
    def fit(cls, labelled: DataFrame, sample_rows: int = 20_000, trees: int = 20, depth: int = 4) -> "UrlModel":
        """Fit to ``labelled`` (url, host, path, blocked).  Suffix statistics
        count all its distinct urls; the trees are fitted to about
        ``sample_rows`` of them, chosen by hash.  With one class only, every
        url gets that class; with none, ``allow``.  Urls whose label is null are
        left out.

        While the trees are fitted, a url's suffix statistic comes from the
        half of the urls that it does not belong to.  It so never holds the
        url's own label, and suffixes that are new to it occur as they will
        among the urls to be judged.
        """
        labelled = labelled.where(F.col("blocked").isNotNull())
        counts = stored(_suffix_counts(labelled), "suffixes")
        urls, blocked = F.col("urls0") + F.col("urls1"), F.col("blocked0") + F.col("blocked1")
        known, bad = counts.agg(F.coalesce(F.sum(urls), F.lit(0)), F.coalesce(F.sum(blocked), F.lit(0.0))).first()
        rate = bad / known if known else 0.0
        suffixes = _suffix_rates(counts, urls, blocked, rate)
        if not 0 < bad < known:
            return cls(suffixes, rate)
        chosen = F.pmod(F.xxhash64("url"), F.lit(1_000_003)) < sample_rows / known * 1_000_003
        sample = with_features(labelled.where(chosen).groupBy("url", "host", "path").agg(F.max("blocked").cast("double").alias("label")))
        halves = [
            cls.vectors(
                sample.where(_half(F.col("url")) == half),
                _suffix_rates(counts, F.col(f"urls{1 - half}"), F.col(f"blocked{1 - half}"), rate),
                rate,
            )
            for half in (0, 1)
        ]
        rows = stored(halves[0].unionByName(halves[1]).select("label", "features").coalesce(4), "labelled_urls")
        return cls(suffixes, rate, GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(rows))

    def verdicts(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path and further columns) with ``predicted``."""
        kept = [F.col(c) for c in urls.columns]
        if self.trees is None:
            return urls.select(*kept, F.lit(BLOCK if self.block_share == 1 else ALLOW).alias("predicted"))
        judged = self.trees.transform(self.vectors(with_features(urls), self.suffixes, self.block_share))
        return judged.select(*kept, F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW).alias("predicted"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Judge every url of ``pages`` (page_id, url).

    Returns page_id, host, path, the longest rule that fits (or null) and the
    verdict: the rule's, else that of a model fitted to the urls that rules
    decide.  A null url has an empty host and path and is judged as such.
    """
    urls = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ordered = sorted(rules, key=lambda r: len(r.text), reverse=True)
    rule = F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), r.text) for r in ordered], F.lit(None).cast("string"))
    decided = F.coalesce(*[F.when(F.col("rule") == r.text, r.verdict) for r in ordered], F.lit(None).cast("string"))
    ruled = urls.withColumn("rule", rule).withColumn("decided", decided)
    labelled = ruled.where(F.col("decided").isNotNull())
    model = UrlModel.fit(labelled.select("url", "host", "path", (F.col("decided") == BLOCK).alias("blocked")))
    return model.verdicts(ruled).select(
        "page_id", "host", "path", "rule", F.coalesce("decided", "predicted").alias("verdict")
    )
