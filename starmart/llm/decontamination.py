"""Benchmark decontamination by Wu-Manber search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern;
an item with fewer words is one pattern.  Patterns of equal length m share a
table: the last two words under the search window tell how far it may move
without missing a pattern (mostly m - 1 words), and where it may not move, a
bucket for those two words lists the patterns to compare directly, grouped by
their first two words.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import checkpointed
from .storage import built_once
from .words import plain_words

_FOUND = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>>"


class PatternTable:
    """Shift table and suffix buckets for patterns of one length in words."""

    def __init__(self, length: int, patterns: dict[tuple, set]):
        self.length = length
        self.block = min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict] = defaultdict(lambda: defaultdict(list))
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                key = pattern[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.default), length - end)
            self.buckets[pattern[-self.block:]][pattern[:self.block]].append((pattern, items))

    def search(self, words: list[bytes]):
        """Yield (first word, item ids) for every occurrence of a pattern."""
        at, block, default, shift = self.length, self.block, self.default, self.shift
        while at <= len(words):
            key = tuple(words[at - block:at])
            step = shift.get(key, default)
            if step:
                at += step
                continue
            first = at - self.length
            candidates = self.buckets[key].get(tuple(words[first:first + block]), ())
            if candidates:
                under = tuple(words[first:at])
                for pattern, items in candidates:
                    if pattern == under:
                        yield first, items
            at += 1


def pattern_tables(items: list[tuple[str | None, str | None]], window: int) -> list[PatternTable]:
    """One table per pattern length for (item id, text) pairs."""
    patterns: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = plain_words(text)
        length = min(window, len(words))
        for first in range(len(words) - length + 1 if length else 0):
            patterns[length][tuple(words[first:first + length])].add(item)
    return [PatternTable(length, found) for length, found in sorted(patterns.items())]


def search_text(text: str | None, tables: list[PatternTable], earlier=None) -> tuple[int, list, list]:
    """Word count, merged (first, last) word spans inside occurrences, and
    ids of occurring items, joined with those found ``earlier``."""
    words = plain_words(text)
    spans = [tuple(span) for span in earlier["spans"]] if earlier else []
    items = set(earlier["items"]) if earlier else set()
    for table in tables:
        for first, ids in table.search(words):
            spans.append((first, first + table.length - 1))
            items.update(ids)
    merged: list[list[int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return len(words), [tuple(span) for span in merged], sorted(i for i in items if i is not None)


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16_000_000
) -> DataFrame:
    """``docs`` packed as ``row`` beside ``found``: word count, word spans that
    occur in ``benchmark`` (item_id, text), and the ids of those items.

    The benchmark is searched in blocks of about ``block_bytes`` of text, so
    what is sent to the tasks stays bounded; further blocks add to what the
    earlier ones found.  Null texts have no words.  Items without an id mark
    words but are not listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-total // block_bytes) or 1
    result = docs.select(F.struct(*docs.columns).alias("row"), F.lit(None).cast(_FOUND).alias("found"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        tables = built_once(spark, [tuple(r) for r in part.collect()], lambda found: pattern_tables(found, window))
        search = F.udf(lambda text, earlier, tables=tables: search_text(text, tables(), earlier), _FOUND)
        result = result.select("row", search("row.text", "found").alias("found"))
        if block + 1 < blocks:
            result = checkpointed(result)
    return result
