"""Personal data: format matches, and identifiers found through their context.

Emails, IP addresses, card and phone numbers in their usual formats are
matched directly and serve as seeds.  Bootstrapping then looks for the words
that introduce them.  A pattern is one or two words before an identifier; it
is trusted as far as what it introduces is trusted, and an identifier as far
as the best pattern that introduces it.  After a few rounds over this graph,
patterns that nearly always introduce personal data uncover identifiers whose
format alone would not have given them away.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import checkpointed
from .storage import built_once, stored

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: bigint, end: bigint, seed: boolean>>"
_CANDIDATES = "array<struct<start: bigint, words: int, kind: int, end: bigint>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# starting inside a run of digits never matches where its first digit does not
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# a number in any spelling, without digits that belong to a word
_NUMBER = re.compile(r"[^\w\s]*[0-9][\x20().0-9-]*[0-9](?!\w)")
# white-space tokens with a digit or an @, as every identifier has one
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_EDGES = "\"'`.,;:!?()[]{}<>|"
_OPENING = "\"'`([{<"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, @ and domain, found from each @ outwards."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def seed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything in a known format, in code points,
    ordered by kind and start."""
    spans = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        # more than three digits after leading zeros are over 255
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _words_before(text: str, at: int) -> list[str]:
    """The last two words before ``at``, or as many as there are."""
    width = 40
    while True:
        words = text[max(0, at - width):at].split()
        # the first word may be cut off
        if len(words) > 2 or width >= at:
            return [word.lower() for word in words[-2:]]
        width *= 4


def _contexts(before: list[str]) -> list[str]:
    """Patterns that end right before a position: its last word and words."""
    return [" ".join(before[-n:]) for n in (1, 2) if len(before) >= n]


def _identifier(found: str, kind: str) -> str | None:
    """``found`` without punctuation around it, if it could be of ``kind``."""
    core = found.strip(_EDGES)
    # a bracket whose other half stands between the digits is part of them
    if core.count(")") > core.count("(") and f"({core}" in found:
        core = f"({core}"
    elif core.count("(") > core.count(")") and f"{core})" in found:
        core = f"{core})"
    size = len(core) - core.count(" ")
    fits = "@" in core if kind == "email" else size >= 6 and 2 * len(_digits(core)) > size
    return core if fits else None


def introductions(text: str, seeds: list[tuple[str, int, int]]) -> Iterator[tuple[str, str, str]]:
    """(kind, pattern, identifier) for every seed that begins a token."""
    for kind, start, end in seeds:
        first = start
        while first and text[first - 1] in _OPENING:
            first -= 1
        if not first or text[first - 1].isspace():
            for pattern in _contexts(_words_before(text, first)):
                yield kind, pattern, text[start:end]


def introduced(
    text: str, patterns: dict[str, tuple], seeds: list[tuple[str, int, int]]
) -> Iterator[tuple[str, str, int, int]]:
    """(kind, pattern, start, end) of what follows each pattern and has a
    digit or an @: a token, or for all kinds but emails a whole number, which
    may have spaces but ends before the next seed."""
    starts = sorted(start for _, start, _ in seeds)
    reach = 0
    for m in _TOKEN.finditer(text):
        if m.start() >= reach:
            following = bisect_right(starts, m.start())
            number = _NUMBER.match(text, m.start(), starts[following] if following < len(starts) else len(text))
            reach = max(m.end(), number.end() if number else 0)
        for pattern in _contexts(_words_before(text, m.start())):
            for kind in patterns.get(pattern, ()):
                yield kind, pattern, m.start(), m.end() if kind == "email" else max(m.end(), reach)


def _seed_patterns(docs: DataFrame, support: int) -> DataFrame:
    """Patterns that introduce at least ``support`` different seeds: kind,
    pattern."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {row for text in batch["text"] for row in introductions(text, seed_spans(text))}
            yield pd.DataFrame(list(rows), columns=["kind", "pattern", "identifier"])

    found = docs.mapInPandas(count, "kind string, pattern string, identifier string").distinct()
    counted = found.groupBy("kind", "pattern").agg(F.count(F.lit(1)).alias("different"))
    return counted.where(F.col("different") >= support).select("kind", "pattern")


def by_pattern(rows: list[tuple[str, str]]) -> dict[str, tuple]:
    """The kinds of each pattern, from (kind, pattern) pairs."""
    result: dict[str, tuple] = {}
    for kind, pattern in sorted(rows, key=lambda row: KINDS.index(row[0])):
        result[pattern] = (*result.get(pattern, ()), kind)
    return result


def _blocks(patterns: DataFrame, size: int) -> Iterator[Callable[[], dict[str, tuple]]]:
    """``patterns`` (kind, pattern) in blocks of about ``size`` rows, as
    functions that give a block inside tasks; at least one block."""
    blocks = -(-patterns.count() // size) or 1
    for block in range(blocks):
        part = patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(blocks)) == block)
        yield built_once(patterns.sparkSession, [tuple(row) for row in part.select("kind", "pattern").collect()], by_pattern)


def occurrences(text: str, patterns: dict[str, tuple]) -> Counter:
    """How often each pattern stands before another word of ``text``."""
    words = text.lower().split()
    found = Counter(filter(patterns.__contains__, words[:-1]))
    found.update(filter(patterns.__contains__, map(" ".join, zip(words, words[1:-1]))))
    return found


def _graph(docs: DataFrame, patterns: Callable[[], dict[str, tuple]]) -> DataFrame:
    """What follows each pattern, and how often: kind, pattern, identifier
    (null for ordinary words), seed, times."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = patterns()
        for batch in batches:
            edges, total = Counter(), Counter()
            for text in batch["text"]:
                total.update(occurrences(text, known))
                found = seed_spans(text)
                seeds = {(kind, start): text[start:end] for kind, start, end in found}
                for kind, pattern, start, end in introduced(text, known, found):
                    follows = text[start:end]
                    seed = seeds.get((kind, start + len(follows) - len(follows.lstrip(_OPENING))))
                    if identifier := seed or _identifier(follows, kind):
                        edges[kind, pattern, identifier, seed is not None] += 1
            words = Counter({(kind, pattern): times for pattern, times in total.items() for kind in known[pattern]})
            for (kind, pattern, *_), times in edges.items():
                words[kind, pattern] -= times
            rows = [(*edge, times) for edge, times in edges.items()]
            rows += [(*edge, None, False, times) for edge, times in words.items()]
            yield pd.DataFrame(rows, columns=["kind", "pattern", "identifier", "seed", "times"])

    edges = docs.mapInPandas(count, "kind string, pattern string, identifier string, seed boolean, times long")
    return edges.groupBy("kind", "pattern", "identifier", "seed").agg(F.sum("times").alias("times"))


def trusted_patterns(
    docs: DataFrame, trust: float = 0.9, support: int = 5, rounds: int = 3, block: int = 200_000
) -> DataFrame:
    """Patterns that introduce personal data, learned from ``docs`` (text, no
    nulls): kind, pattern.

    Texts are searched for about ``block`` patterns at a time, so what is sent
    to the tasks stays bounded.
    """
    seeded = stored(_seed_patterns(docs, support), "patterns")
    edges = reduce(DataFrame.unionByName, [stored(_graph(docs, part), "patterns") for part in _blocks(seeded, block)])
    unproven = edges.where(F.col("identifier").isNotNull() & ~F.col("seed")).select("kind", "pattern", "identifier", "times")
    totals = edges.groupBy("kind", "pattern").agg(
        F.sum("times").alias("total"), F.sum(F.when(F.col("seed"), F.col("times")).otherwise(0)).alias("proven")
    )
    rated = totals.select("kind", "pattern", (F.col("proven") / (F.col("total") + 1)).alias("trust"))
    for _ in range(rounds - 1):
        best = unproven.join(rated, ["kind", "pattern"]).groupBy("kind", "identifier").agg(F.max("trust").alias("best"))
        gained = unproven.join(best, ["kind", "identifier"]).groupBy("kind", "pattern").agg(
            F.sum(F.col("times") * F.col("best")).alias("gained")
        )
        worth = F.col("proven") + F.coalesce("gained", F.lit(0.0))
        rated = totals.join(gained, ["kind", "pattern"], "left").select(
            "kind", "pattern", (worth / (F.col("total") + 1)).alias("trust")
        )
    return stored(rated.where(F.col("trust") >= trust).select("kind", "pattern"), "patterns")


def candidates(text: str, seeds: list[tuple[str, int, int]], patterns: dict[str, tuple]) -> list[tuple[int, int, int, int]]:
    """(start, words in the pattern, place in ``KINDS``, end) of everything
    that ``patterns`` introduce, could be of their kind and touches no seed."""
    if not patterns:
        return []
    spans = sorted((start, end) for _, start, end in seeds)
    starts, reached = [start for start, _ in spans], list(accumulate((end for _, end in spans), max))

    def free(start: int, end: int) -> bool:
        earlier = bisect_left(starts, end)
        return not earlier or reached[earlier - 1] <= start

    return [
        (start, pattern.count(" ") + 1, KINDS.index(kind), end)
        for kind, pattern, start, end in introduced(text, patterns, seeds)
        if free(start, end) and _identifier(text[start:end], kind)
    ]


def all_spans(text: str | None, patterns: dict[str, tuple], earlier=()) -> list[tuple[str, int, int, bool]]:
    """Seeds of ``text`` and identifiers that ``patterns`` introduce, as
    (kind, start, end, seed), ordered by kind and start.  What patterns
    introduce counts once, also if other patterns found it ``earlier``."""
    text = text or ""
    seeds = seed_spans(text)
    spans = [(*span, True) for span in seeds]
    taken = 0
    for start, _, kind, end in sorted([*map(tuple, earlier or ()), *candidates(text, seeds, patterns)]):
        if start >= taken:
            core = _identifier(text[start:end], KINDS[kind])
            first = text.index(core, start)
            spans.append((KINDS[kind], first, first + len(core), False))
            taken = end
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_personal_data(docs: DataFrame, patterns: DataFrame, block: int = 200_000) -> DataFrame:
    """``docs`` packed as ``row`` beside ``found``, the spans of its column
    ``text`` (see ``SPANS``); null and empty texts have none.

    ``patterns`` (kind, pattern) are applied about ``block`` at a time.
    Further blocks add to what the earlier ones found.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    result = docs.select(row.alias("row"), F.lit(None).cast(_CANDIDATES).alias("earlier"))
    parts = _blocks(patterns, block)
    part = next(parts)
    for following in parts:

        def add(text, earlier, part=part):
            text = text or ""
            return [*map(tuple, earlier or ()), *candidates(text, seed_spans(text), part())]

        result = checkpointed(result.select("row", F.udf(add, _CANDIDATES)("row.text", "earlier").alias("earlier")))
        part = following
    find = F.udf(lambda text, earlier: all_spans(text, part(), earlier), SPANS)
    return result.select("row", find("row.text", "earlier").alias("found"))


def masked(text: str | None, spans: list) -> str | None:
    """``text`` with every span replaced by its kind, as in ``<EMAIL>``;
    overlapping spans become one."""
    if not spans:
        return text
    parts, end = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= end:
            parts += [text[end:span["start"]], f"<{span['kind'].upper()}>"]
        end = max(end, span["end"])
    return "".join(parts) + text[end:]


mask_spans = F.udf(masked, T.StringType())
