"""Fill-in-the-middle training examples.

A text is cut at two token boundaries, and its parts are put in another
order, so that a model learns to write what is missing between them.

The boundaries of a text form a compressed set of offsets: one container for
every 65,536 characters, held as an array, a bitmap or runs, whichever is
smallest, beside running totals.  The k-th boundary is then found by a search
over the containers and a selection inside one of them, without a list of all
tokens, which matters for very long texts.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
_CUTS = "n long, first long, second long"


class ArrayContainer:
    """Few values: a sorted array."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.values[k])


class BitmapContainer:
    """Many scattered values: one bit each, with running totals per byte."""

    def __init__(self, members: np.ndarray):
        self.bits = np.packbits(members, bitorder="little")
        self.totals = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)

    def select(self, k: int) -> int:
        byte = int(np.searchsorted(self.totals, k, side="right"))
        skip = k - (int(self.totals[byte - 1]) if byte else 0)
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1], bitorder="little"))[skip])


class RunContainer:
    """Values in a row: the first of each run, with running totals."""

    def __init__(self, firsts: np.ndarray, sizes: np.ndarray):
        self.firsts, self.totals = firsts, np.cumsum(sizes)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.totals, k, side="right"))
        return int(self.firsts[run]) + k - (int(self.totals[run - 1]) if run else 0)


def container(members: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest form of a set given as one boolean for each value."""
    values = np.flatnonzero(members)
    breaks = np.flatnonzero(np.diff(values) != 1) + 1
    sizes = {"array": 2 * len(values), "bitmap": SPAN // 8, "runs": 4 * (len(breaks) + 1)}
    form = min(sizes, key=sizes.get)
    if form == "runs":
        starts = np.concatenate([[0], breaks])
        return RunContainer(values[starts], np.diff(np.append(starts, len(values))))
    return ArrayContainer(values) if form == "array" else BitmapContainer(members)


class BoundarySet:
    """A set of offsets, given as one boolean for each offset from 0 on."""

    def __init__(self, members: np.ndarray):
        self.places, self.containers, self.totals = [], [], []
        self.size = 0
        for start in range(0, len(members), SPAN):
            part = members[start:start + SPAN]
            if count := int(np.count_nonzero(part)):
                self.places.append(start)
                self.containers.append(container(part))
                self.totals.append(self.size)
                self.size += count

    def select(self, k: int) -> int:
        """The member with ``k`` smaller ones."""
        at = bisect_right(self.totals, k) - 1
        return self.places[at] + self.containers[at].select(k - self.totals[at])


def boundaries(text: str) -> BoundarySet:
    """Where tokens begin or end in ``text``: every offset but those between
    two letters A-Z or a-z.  The first is 0, the last the length."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4") | 0x20
    letter = (points >= 0x61) & (points <= 0x7A)
    members = np.ones(len(points) + 1, dtype=bool)
    members[1:-1] = ~(letter[1:] & letter[:-1])
    return BoundarySet(members)


def cuts(text: str | None, a: int, b: int) -> tuple[int, int, int]:
    """The number of tokens n, and the offsets after ``a`` and ``b`` modulo
    n + 1 tokens, the smaller first."""
    found = boundaries(text or "")
    low, high = sorted((a % found.size, b % found.size))
    return found.size - 1, found.select(low), found.select(high)


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 for each key, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def infill_texts(docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """``docs`` (doc_id, text) packed as ``row`` beside ``infill``: n (tokens),
    form, first and second (offsets of the cuts in characters) and output.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of
    these with the suffix before the prefix; the others stay plain, as do
    empty texts and those that hold a marker themselves.  A null text counts
    as empty and a null doc_id as an empty key.  Rows that share a doc_id are
    cut after the same draws.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    a, b, c, d = draws(F.col("row.doc_id"), seed)
    keyed = docs.select(row.alias("row")).select("row", F.coalesce("row.text", F.lit("")).alias("text"), a.alias("a"), b.alias("b"), c.alias("c"), d.alias("d"))
    found = keyed.select("*", F.udf(cuts, _CUTS)("text", "a", "b").alias("at"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | marked | (F.col("c") % 100 >= rate), PLAIN)
        .when(F.col("d") % 100 < suffix_first, SPM)
        .otherwise(PSM)
    )
    formed = found.select("row", "text", "at", form.alias("form"))
    first, second = F.col("at.first").cast("int"), F.col("at.second").cast("int")
    prefix = F.substring("text", F.lit(1), first)
    middle = F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.char_length("text") - second)
    output = (
        F.when(F.col("form") == PLAIN, F.col("text"))
        .when(F.col("form") == PSM, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    return formed.select("row", F.struct("at.n", "form", "at.first", "at.second", output.alias("output")).alias("infill"))


def original_text(form: Column, output: Column) -> Column:
    """The text that ``output`` was made from.  No part holds a marker, so
    each marker parts the output in one place only."""
    start = F.length(F.lit(PREFIX)) + 1
    body = F.substring(output, start, F.char_length(output))
    last = F.split_part(body, F.lit(MIDDLE), F.lit(2))
    parts = F.split_part(body, F.lit(MIDDLE), F.lit(1))
    between = F.when(form == PSM, F.lit(SUFFIX)).otherwise(F.lit(PREFIX))
    one, two = F.split_part(parts, between, F.lit(1)), F.split_part(parts, between, F.lit(2))
    return F.when(form == PLAIN, output).when(form == PSM, F.concat(one, last, two)).otherwise(F.concat(two, last, one))
