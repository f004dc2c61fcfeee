"""Bottom-k fingerprints of documents.

A fingerprint keeps the k smallest hashes among a text's distinct word
shingles.  The k smallest of several fingerprints together are exactly the
fingerprint of the joined shingle sets, so parts can be fingerprinted apart
and merged.  Two fingerprints estimate how alike two texts are, how much of
one lies in the other, and one alone how many distinct shingles there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import spaced_words

SIZE = 128
SHINGLE = 5


@lru_cache(maxsize=4)
def smallest_hashes(text: str | None, size: int = SIZE, shingle: int = SHINGLE) -> list[int]:
    """The ``size`` smallest distinct shingle hashes in ascending order, as
    signed 64-bit numbers.  A shorter text is one shingle; no words, none.

    The last results are remembered, for rows that hold the text of the row
    before or after them as well."""
    words = spaced_words(text)
    if not words:
        return []
    shingles = zip(*(islice(words, i, None) for i in range(min(shingle, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles)), dtype=np.uint64)
    return np.unique(hashes.view(np.int64))[:size].tolist()


fingerprint = F.udf(smallest_hashes, T.ArrayType(T.LongType()))


def as_text(hashes: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def joined(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among those of both texts; 1 for
    two texts without words."""
    both = joined(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    spread = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / spread)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if
    ``a`` has none."""
    common = resemblance(a, b, size) * distinct_shingles(joined(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def merge_by(parts: DataFrame, key: str, column: str, size: int = SIZE, open_keys: int = 20_000) -> DataFrame:
    """One fingerprint per ``key`` from the fingerprints of its parts.

    Tasks merge what they read before anything is shuffled, so a key with
    very many parts sends one fingerprint per task.
    """
    schema = parts.select(key, column).schema

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict = {}
        for batch in batches:
            for k, hashes in zip(batch[key].astype(object), batch[column]):
                k = None if pd.isna(k) else k
                if hashes is not None:
                    found[k] = np.union1d(found.get(k, np.empty(0, np.int64)), hashes)[:size]
                if len(found) > open_keys:
                    yield pd.DataFrame({key: list(found), column: list(found.values())}, dtype=object)
                    found = {}
        yield pd.DataFrame({key: list(found), column: list(found.values())}, dtype=object)

    partial = parts.select(key, column).mapInPandas(merge, schema)
    gathered = partial.groupBy(key).agg(F.flatten(F.collect_list(column)).alias(column))
    return gathered.select(key, F.slice(F.array_sort(F.array_distinct(column)), 1, size).alias(column))
