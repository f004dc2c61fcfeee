"""Text helpers: list splitting and normalised keys, all JVM-side."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form (Spark SQL has no normalisation function; this runs
    Arrow-batched, one vectorised call per batch)."""
    return text.str.normalize("NFC")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(text, sep: str = ",") -> Column:
    """Split a separated list, trim spaces from each item and drop empty
    items.  Null input gives null."""
    items = F.transform(F.split(_col(text), sep), lambda s: F.trim(s))
    return F.filter(items, lambda s: s != "")


def squeeze_spaces(text) -> Column:
    """Trim and reduce runs of spaces to one space."""
    return F.regexp_replace(F.trim(_col(text)), " {2,}", " ")


def name_key(text) -> Column:
    """Person name key: trimmed, runs of spaces reduced to one, lower-cased,
    Unicode NFC."""
    return nfc(F.lower(squeeze_spaces(text)))


def title_key(text) -> Column:
    """Film title key: trimmed, runs of white space reduced to one space,
    Unicode NFC, then lower-cased."""
    t = F.regexp_replace(_col(text), r"(?U)\s+", " ")
    t = F.regexp_replace(t, r"^ | $", "")
    return F.lower(nfc(t))


def variant_key(text) -> Column:
    """Normal form used to spot spelling variants: trimmed and lower-cased."""
    return F.lower(F.trim(_col(text)))
