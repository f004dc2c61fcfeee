"""Near-duplicate detection by SimHash and a binary trie self-join.

Fingerprints are the leaves of a binary trie.  To find all that differ in at
most a few bits, pairs of trie nodes are followed from the top: each step
goes to the children, adds one differing bit where they part, and drops the
pair once more bits differ than allowed.

The trie is cut below its first levels.  Each pair of subtrees whose prefixes
are close enough is one group of work, so every pair of fingerprints meets in
exactly one group.  A group returns links that span its connected sets rather
than all its pairs; the sets are then joined across groups.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .storage import stored
from .words import spaced_words

BITS = 64
_SEED = 42
_PAIRS = 1 << 17


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of ``text`` as a signed 64-bit number: each bit is set
    if it is set in over half of the word shingles' hashes, repeats included.
    A shorter text is one shingle; one without words gives 0."""
    words = spaced_words(text)
    if not words:
        return 0
    shingles = zip(*(islice(words, i, None) for i in range(min(shingle, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


class Components:
    """Connected sets of the leaves 0 to n-1; each is named by its lowest leaf."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self._changes = np.zeros(n, dtype=np.int64)
        self._stale = True

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        label = self.label
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                return
            np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while not np.array_equal(label, label[label]):
                label[:] = label[label]
            self._stale = True

    def settled(self, alo, ahi, blo, bhi) -> np.ndarray:
        """Which pairs of leaf ranges lie wholly within one set."""
        if self._stale:
            self._changes[1:] = np.cumsum(self.label[1:] != self.label[:-1])
            self._stale = False
        c = self._changes
        return (self.label[alo] == self.label[blo]) & (c[alo] == c[ahi - 1]) & (c[blo] == c[bhi - 1])


def close_leaves(leaves: np.ndarray, roots: list[tuple[int, int, int, int]], distance: int) -> np.ndarray:
    """Link the sorted distinct ``leaves`` that differ in at most ``distance``
    bits, below the given pairs of nodes (two ranges of leaves each).
    Returns for each leaf the lowest leaf of its connected set.

    Pairs are followed depth first in bounded portions, and a pair is dropped
    early when all its leaves are connected already.
    """
    found = Components(len(leaves))
    zeros: dict[int, np.ndarray] = {}

    def middle(level, lo, hi):
        if level not in zeros:
            bit = (leaves >> np.uint64(BITS - 1 - level)) & np.uint64(1)
            zeros[level] = np.concatenate([[0], np.cumsum(bit == 0)])
        return lo + zeros[level][hi] - zeros[level][lo]

    start = np.array([(*root, distance) for root in roots], dtype=np.int64).reshape(-1, 5).T
    waiting = [(0, start)]
    while waiting:
        level, pairs = waiting.pop()
        pairs = pairs[:, ~found.settled(*pairs[:4])]
        alo, ahi, blo, bhi, left = pairs
        single = (ahi - alo == 1) & (bhi - blo == 1)
        if single.any():
            a, b = alo[single], blo[single]
            near = np.bitwise_count(leaves[a] ^ leaves[b]) <= distance
            found.link(a[near], b[near])
            alo, ahi, blo, bhi, left = pairs = pairs[:, ~single]
        if not len(alo) or level == BITS:
            continue
        amid, bmid = middle(level, alo, ahi), middle(level, blo, bhi)
        apart = alo != blo
        children = np.concatenate([
            [alo, amid, blo, bmid, left],
            [amid, ahi, bmid, bhi, left],
            [alo, amid, bmid, bhi, left - 1],
            np.array([amid, ahi, blo, bmid, left - 1])[:, apart],
        ], axis=1)
        alo, ahi, blo, bhi, left = children
        children = children[:, (alo < ahi) & (blo < bhi) & (left >= 0)]
        for at in range(0, children.shape[1], _PAIRS):
            waiting.append((level + 1, children[:, at:at + _PAIRS]))
    return found.label


def _group_links(distance: int):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        leaves = group["leaf"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(leaves)
        leaves, ids = leaves[order], group["first_id"].to_numpy()[order]
        n, cut = len(leaves), int((group["side"] == 0).sum())
        # the lower subtree sorts first; a subtree paired with itself is one side
        root = [(0, n, 0, n)] if cut == n else [(0, cut, cut, n)] if cut else []
        label = close_leaves(leaves, root, distance)
        linked = label != np.arange(n)
        to, signed = label[linked], leaves.view(np.int64)
        return pd.DataFrame({"a_id": ids[linked], "a_leaf": signed[linked], "b_id": ids[to], "b_leaf": signed[to]})

    return links


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, leaves: int = 1 << 20) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) by linked fingerprints.

    Fingerprints over ``shingle`` words link where at most ``distance`` bits
    differ.  Returns one row per document: doc_id, fingerprint (signed) and
    component_id, the smallest doc_id that links lead to.  Null and empty
    texts share fingerprint 0.  Rows with a null doc_id take the component_id
    of their fingerprint, or null if no other row has it.

    ``leaves`` is the aim for distinct fingerprints in one subtree.  Each of
    them goes to one group per prefix within ``distance`` bits of its own.
    """
    fingerprint = F.udf(lambda text: simhash(text, shingle), "bigint")
    marked = stored(docs.select("doc_id", fingerprint("text").alias("fingerprint")), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    levels = max(5, (prints.count() // leaves).bit_length())
    masks = [sum(1 << bit for bit in bits) for n in range(distance + 1) for bits in combinations(range(levels), n)]
    prefix = F.shiftrightunsigned("fingerprint", BITS - levels)
    members = (
        prints.where(F.col("first_id").isNotNull())
        .select("first_id", F.col("fingerprint").alias("leaf"), prefix.alias("own"), F.explode(F.lit(masks)).alias("mask"))
        .withColumn("other", F.col("own").bitwiseXOR(F.col("mask")))
        .select("first_id", "leaf", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                (F.col("own") > F.col("other")).cast("int").alias("side"))
    )
    id_type = prints.schema["first_id"].dataType.simpleString()
    links = members.groupBy("low", "high").applyInPandas(
        _group_links(distance), f"a_id {id_type}, a_leaf long, b_id {id_type}, b_leaf long"
    )
    # a node is named by doc_id first, so the smallest node has the smallest doc_id
    node = lambda side: F.struct(F.col(f"{side}_id").alias("id"), F.col(f"{side}_leaf").alias("leaf"))
    components = connected_components(stored(links.select(node("a").alias("a"), node("b").alias("b")), "links"))
    roots = components.select(F.col("node.leaf").alias("fingerprint"), F.col("root.id").alias("root"))
    named = stored(
        prints.join(roots, "fingerprint", "left").select(
            "fingerprint", F.coalesce("root", "first_id").alias("component_id")
        ),
        "components",
    )
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
