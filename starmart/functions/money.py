"""Money held as text, such as ``$ 123456``.

The dashboard's dollar rule: a gross counts as US dollars when its text
starts with ``$`` and does not contain ``NULL`` (case-sensitive).  Every
``'$ '`` is removed, then every space, and the rest must be a plain decimal
number, rounded half away from zero to a whole number.  Other currencies are
excluded, never converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"

USD = "usd"
MISSING = "missing"
OTHER_CURRENCY = "other_currency"
UNPARSABLE = "unparsable"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_dollar_text(gross) -> Column:
    """Text that the dashboard treats as a dollar amount (null-safe: false)."""
    g = _col(gross)
    return F.coalesce(g.startswith("$") & ~g.contains("NULL"), F.lit(False))


def dollar_digits(gross) -> Column:
    """The gross text with every ``'$ '`` and then every space removed."""
    g = _col(gross)
    return F.replace(F.replace(g, F.lit("$ "), F.lit("")), F.lit(" "), F.lit(""))


def parse_usd(gross) -> Column:
    """Whole-dollar revenue as a long, or null when the text is not a
    parseable dollar amount.  Never raises, also under ANSI mode."""
    digits = dollar_digits(gross)
    # only the first fraction digit decides how a number rounds
    number = F.when(digits.rlike(PLAIN_DECIMAL), F.regexp_replace(digits, r"(\.[0-9])[0-9]+", "$1"))
    rounded = F.round(number.try_cast("decimal(38,1)"), 0)
    return F.when(is_dollar_text(gross), rounded.try_cast("long"))


def usd_status(gross) -> Column:
    """Why a gross has (``usd``) or lacks a dollar revenue."""
    g = _col(gross)
    return (
        F.when(g.isNull() | (g == "") | g.contains("NULL"), F.lit(MISSING))
        .when(~g.startswith("$"), F.lit(OTHER_CURRENCY))
        .when(parse_usd(g).isNotNull(), F.lit(USD))
        .otherwise(F.lit(UNPARSABLE))
    )


def currency_prefix(gross) -> Column:
    """Currency of a gross text: the part before the first space (the whole
    text when it has none) when it is letters or ``$`` only; ``$`` directly
    followed by a digit counts as ``$``; null, ``''`` and ``NULL`` give
    null; anything else ``other``."""
    g = _col(gross)
    head = F.substring_index(g, " ", 1)
    return (
        F.when(g.isNull() | (g == "") | (g == "NULL"), F.lit(None).cast("string"))
        .when(g.rlike(r"^\$[0-9]"), F.lit("$"))
        .when(head.rlike(r"^[\p{L}$]+\z"), head)
        .otherwise(F.lit("other"))
    )
