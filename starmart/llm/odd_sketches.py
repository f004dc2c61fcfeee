"""Near copies among documents, by MinHash samples and odd sketches.

Two texts are linked where their sets of word shingles are alike enough.  To
find such pairs without comparing all texts:

1. Every set is sampled by MinHash.  Samples are joined into bands, and sets
   that share a band meet in a bucket.
2. An odd sketch folds the samples of a set into a bitmap that keeps only the
   parity of each bit.  Equal samples cancel out in the XOR of two bitmaps, so
   its population count tells how many samples differ.  It decides which sets
   of a bucket belong to one family.
3. Only members of a family are compared on their full sets, which decides.

Equal sets are one from the start.  Nothing expands a group into all its
pairs: each step returns links that span what belongs together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .storage import stored
from .words import spaced_words

SHINGLE = 5
BANDS, ROWS = 25, 5
SAMPLES = BANDS * ROWS
BITS = 256
_PART = 1024
_COLUMNS = 4096

_draw = np.random.default_rng(5)
_ORDER = _draw.integers(0, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS, _FOLDS = _draw.integers(0, 2**31, (2, SAMPLES), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS, _MASKS = _draw.integers(0, 2**32, (2, SAMPLES), dtype=np.uint32)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct hashes of all runs of five words, in ascending order.  A
    shorter text is one run; a text without words has none."""
    words = spaced_words(text)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    runs = max(min(len(words), 1), len(words) - SHINGLE + 1)
    mixed = np.zeros(runs, dtype=np.uint64)
    for i in range(min(SHINGLE, len(words))):
        mixed += hashes[i:i + runs] * _ORDER[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def samples(shingles: np.ndarray) -> np.ndarray:
    """For each of ``SAMPLES`` random orders, the first of a set's hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(short), _PART):
        part = short[at:at + _PART, None] * _FACTORS
        part += _OFFSETS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def odd_sketch(sampled: np.ndarray) -> bytes:
    """One bit of parity for each of ``BITS`` places that samples fall into."""
    places = ((sampled ^ _MASKS) * _FOLDS) >> np.uint32(32 - (BITS - 1).bit_length())
    return np.packbits(np.bincount(places, minlength=BITS) & 1).tobytes()


def farthest(similarity: float) -> float:
    """The most bits in which sketches of sets this alike differ, but for
    chances of about one in a million: the number expected if the samples that
    differ are seven standard deviations above their mean."""
    differing = SAMPLES * (1 - similarity) + 7 * np.sqrt(SAMPLES * similarity * (1 - similarity))
    return BITS / 2 * (1 - (1 - 2 / BITS) ** (2 * differing))


def described(text: str | None) -> tuple[int, bytes, list[int], bytes] | None:
    """A text's set of shingles: its size, a name for it, its bands and its
    odd sketch; null for a text without words."""
    shingles = shingle_set(text)
    if not len(shingles):
        return None
    sampled = samples(shingles)
    bands = [xxhash.xxh64_intdigest(band.tobytes(), seed=i) for i, band in enumerate(sampled.reshape(BANDS, ROWS))]
    name = xxhash.xxh3_128_digest(shingles.tobytes())
    return len(shingles), name, np.array(bands, dtype=np.uint64).view(np.int64).tolist(), odd_sketch(sampled)


def whole_runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, sorted by ``key``, divided anew so that rows
    with an equal key come together."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        done = len(keys) - int(np.searchsorted(keys[::-1] != keys[-1:], True)) if len(keys) else 0
        if done:
            yield pd.concat([*held, batch[:done]])
            held = []
        held.append(batch[done:])
    if held:
        yield pd.concat(held)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what belongs together among 0 to n - 1, where
    ``near(i, others)`` tells which others are linked with i."""
    rest = np.arange(n)
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            linked = near(at, rest)
            for other in rest[linked].tolist():
                yield at, other
                reached.append(other)
            rest = rest[~linked]


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of every run of at least two equal ``keys``."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    ends = np.append(starts[1:], len(keys))
    shared = ends - starts > 1
    return zip(starts[shared].tolist(), ends[shared].tolist())


def _links(names: np.ndarray, found: list[tuple[int, int]]) -> pd.DataFrame:
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": names[pairs[:, 0]], "b": names[pairs[:, 1]]})


def _alike_sketches(most: float):
    """Link the sets of each bucket whose sketches differ in few bits."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "bucket"):
            sketches = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint64).reshape(len(rows), -1)
            found = []
            for start, end in _runs(rows["bucket"].to_numpy()):
                own = sketches[start:end]
                near = lambda i, others: np.bitwise_count(own[others] ^ own[i]).sum(axis=1) <= most
                found += [(start + a, start + b) for a, b in spanning_links(end - start, near)]
            yield _links(rows["name"].to_numpy(), found)

    return link


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many members every two of ``sets`` share."""
    sizes = [len(s) for s in sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    keep = shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for first in range(0, int(shared.sum()), _COLUMNS):
        low, high = np.searchsorted(column, [first, first + _COLUMNS])
        part = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        part[owner[low:high], column[low:high] - first] = 1
        common += (part @ part.T).astype(np.int64)
    np.fill_diagonal(common, sizes)
    return common


def _alike_sets(percent: int):
    """Link the sets of each group that share enough of their members."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "group"):
            rows = rows.drop_duplicates(["group", "name"])
            found = []
            for start, end in _runs(rows["group"].to_numpy()):
                sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"][start:end]]
                common, sizes = common_shingles(sets), np.array([len(s) for s in sets])
                alike = 100 * common >= percent * (sizes[:, None] + sizes - common)
                found += [(start + a, start + b) for a, b in spanning_links(len(sets), lambda i, others: alike[i, others])]
            yield _links(rows["name"].to_numpy(), found)

    return link


def _families(sets: DataFrame, percent: int, crowd: int) -> DataFrame:
    """Sets that may be linked with others: node (name) and root (family)."""
    buckets = sets.select("name", "sketch", F.explode("bands").alias("bucket"))
    crowded = stored(buckets.groupBy("bucket").count().where(F.col("count") > crowd).select("bucket"), "buckets")
    dealt = buckets.join(crowded, "bucket", "left_anti").repartition("bucket").sortWithinPartitions("bucket")
    links = dealt.mapInPandas(_alike_sketches(farthest(percent / 100)), "a binary, b binary")
    together = buckets.join(crowded, "bucket").select("bucket", "name")
    firsts = stored(together.groupBy("bucket").agg(F.min("name").alias("b")), "buckets")
    starred = together.join(firsts, "bucket").select(F.col("name").alias("a"), "b")
    return connected_components(links.unionByName(starred))


def near_copies(
    docs: DataFrame, percent: int = 85, crowd: int = 2000, block_sets: int = 1000, block_shingles: int = 1_000_000
) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose sets of five-word
    shingles share at least ``percent`` of all their members, directly or over
    others in between.

    Returns one row per document: doc_id, n_shingles (the size of its set)
    and component_id, the smallest doc_id of its group.  A text without words
    is linked with nothing.  A null doc_id takes part as any other and is
    named only where its group has no other.

    The sets of a bucket with more than ``crowd`` of them are taken for one
    family, which costs time but no link.  Families are compared in blocks of
    about ``block_sets`` sets and ``block_shingles`` shingles, every two
    blocks in a task of their own.
    """
    about = F.udf(described, "n long, name binary, bands array<long>, sketch binary")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = stored(keyed.select("doc_id", "text_hash", about("text").alias("set")).select("doc_id", "text_hash", "set.*"), "shingles")
    home = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("home")
    named = rows.where(F.col("name").isNotNull())
    sets = stored(named.groupBy("name").agg(home, *[F.first(c).alias(c) for c in ("n", "bands", "sketch")]), "shingles")

    families = _families(sets, percent, crowd)
    members = stored(families.join(sets.select(F.col("name").alias("node"), "home", "n"), "node"), "families")
    weight = F.greatest(F.count(F.lit(1)) / block_sets, F.sum("n") / block_shingles)
    blocks = stored(members.groupBy("root").agg(F.ceil(weight).cast("int").alias("blocks")), "families")
    wanted = members.join(blocks, "root").select(
        F.col("home.doc_id").alias("home_id"), F.col("home.text_hash").alias("home_hash"), F.col("node").alias("name"), "root", "blocks"
    )
    texts = keyed.join(wanted, F.col("doc_id").eqNullSafe(F.col("home_id")) & (F.col("text_hash") == F.col("home_hash")))
    own = F.pmod(F.xxhash64("name"), "blocks").cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own)
    )
    members_of = F.udf(lambda text: shingle_set(text).tobytes(), "binary")
    compared = texts.select("name", "root", own.alias("own"), others.alias("others"), members_of("text").alias("shingles"))
    pairs = compared.select("name", "root", "own", "shingles", F.explode("others").alias("other"))
    group = F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("group")
    dealt = pairs.select("name", "shingles", group).repartition("group").sortWithinPartitions("group")
    links = stored(dealt.mapInPandas(_alike_sets(percent), "a binary, b binary"), "links")

    linked = stored(connected_components(links), "components").withColumnRenamed("node", "name")
    placed = sets.select("name", F.col("home.doc_id").alias("first_id")).join(linked, "name", "left")
    placed = placed.select("name", "first_id", F.coalesce("root", "name").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    result = stored(placed.select("name", "root").join(smallest, "root").select("name", "component_id"), "components")
    return rows.join(result, "name", "left").select(
        "doc_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_shingles"),
        F.when(F.col("name").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
