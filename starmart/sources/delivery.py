"""CSV records from a delivery stored as physical text lines.

A delivered file arrives as rows (file_name, line_no, line).  A CSV record
may span lines when a quoted field holds a line break.  A quote opens a field
only at the field's start; a stray one elsewhere spoils its own record alone.
Each line therefore tells whether it ends inside a quoted field, once for
starting outside and once for starting inside of one.  It either fixes that
state, keeps it or flips it.  The state after a line follows from the last
line that fixed it and the flips since, both found block-wise
(:mod:`starmart.operators.keys`), so that one large file is not read by one
task.  Lines are grouped into records only when a record spans
several lines; single-line records pass through without a shuffle.

Fields are split JVM-side with a regular expression: a field is either a
quoted run (``"..."`` with ``""`` for a quote) or a run of characters other
than comma and quote.  A record that does not match that grammar as a whole
is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.keys import prefix_sum, running_max

QUOTED = r'"(?:[^"]++|"")*+"'
BARE = r'[^",]*+'
FIELD = f"(?:{QUOTED}|{BARE})"
RECORD = rf"^{FIELD}(?:,{FIELD})*+\z"
# any closed field, well formed or not, and the start of one that stays open
CLOSED = rf'(?:{QUOTED}[^,]*+|(?!")[^,]*+)'
OPEN = r'"(?:[^"]++|"")*+\z'
OPEN_FROM_OUTSIDE = rf"^(?:{CLOSED},)*+{OPEN}"
OPEN_FROM_INSIDE = rf'^(?:[^"]++|"")*+(?:\z|"[^,]*+,(?:{CLOSED},)*+{OPEN})'
# every field preceded by a comma, so that each field is a non-empty match
TOKEN = f",({QUOTED}|{BARE})"


def open_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``_starts``, whether a record starts there, and
    ``_open_after``, whether the line ends inside a quoted field."""
    outside, inside = F.col("line").rlike(OPEN_FROM_OUTSIDE), F.col("line").rlike(OPEN_FROM_INSIDE)
    ends = lines.select("file_name", "line_no", "line", outside.alias("_outside"), inside.alias("_inside"))
    flips = (F.col("_outside") & ~F.col("_inside")).cast("long")
    summed = prefix_sum(ends.withColumn("_flip", flips), ["file_name"], "line_no", "_flip", "_flips")
    # the fixed state, less the flips so far, in the lowest bit of a rising number
    fixed = F.when(
        F.col("_outside") == F.col("_inside"),
        F.col("line_no") * 2 + (F.col("_outside").cast("long") + F.col("_flips")) % 2,
    )
    last = running_max(summed.withColumn("_fixed", fixed), ["file_name"], "line_no", "_fixed", "_last")
    state = last.withColumn("_open_after", (F.coalesce("_last", F.lit(0)) + F.col("_flips")) % 2 == 1)
    before = state.where("_open_after").select("file_name", (F.col("line_no") + 1).alias("line_no"), F.lit(True).alias("_within"))
    return state.join(before, ["file_name", "line_no"], "left").select(
        "file_name", "line_no", "line", "_open_after", F.col("_within").isNull().alias("_starts")
    )


def records(lines: DataFrame, max_record_chars: int = 1 << 20) -> DataFrame:
    """Group physical lines into CSV records.

    Returns (file_name, line_no, record, n_lines) with ``line_no`` the
    record's first line.  Records longer than ``max_record_chars`` (only an
    unterminated quote produces those) are returned with a null ``record``
    so that the loader rejects them without assembling their text.
    """
    flagged = open_lines(lines)
    # single-line records: start a record and close every quote they open
    single = flagged.where(F.col("_starts") & ~F.col("_open_after")).select(
        "file_name", "line_no", F.col("line").alias("record"), F.lit(1).cast("long").alias("n_lines")
    )
    multi = flagged.where(~(F.col("_starts") & ~F.col("_open_after")))
    anchored = running_max(
        multi.withColumn("_start_no", F.when(F.col("_starts"), F.col("line_no"))),
        ["file_name"],
        "line_no",
        "_start_no",
        "_record_no",
    )
    sizes = anchored.groupBy("file_name", "_record_no").agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum(F.length("line")) + F.count(F.lit(1)) - 1).alias("_chars"),
    )
    small = sizes.where(F.col("_chars") <= max_record_chars).select("file_name", "_record_no")
    assembled = (
        anchored.join(small, ["file_name", "_record_no"], "left_semi")
        .groupBy("file_name", "_record_no")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
        .select(
            "file_name",
            F.col("_record_no").alias("_rn"),
            F.concat_ws("\n", F.transform("_parts", lambda p: p["line"])).alias("record"),
        )
    )
    multi_records = sizes.select("file_name", "_record_no", "n_lines").join(
        assembled.withColumnRenamed("_rn", "_record_no"), ["file_name", "_record_no"], "left"
    ).select("file_name", F.col("_record_no").alias("line_no"), "record", "n_lines")
    return single.unionByName(multi_records)


def split_fields(record: Column) -> Column:
    """Raw field tokens of a well-formed record (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(TOKEN), 1)


def is_well_formed(record: Column) -> Column:
    return record.rlike(RECORD)


def field_values(tokens: Column, null_tokens: bool) -> Column:
    """Field values from raw tokens: a quoted token is unquoted with ``""``
    read as one quote; an unquoted empty token is null.  With
    ``null_tokens`` any value equal to ``NULL`` or empty is null as well."""

    def value(tok: Column) -> Column:
        quoted = tok.startswith('"')
        inner = F.replace(F.substring(tok, F.lit(2), F.length(tok) - 2), F.lit('""'), F.lit('"'))
        v = F.when(quoted, inner).when(tok == "", F.lit(None).cast("string")).otherwise(tok)
        if null_tokens:
            v = F.when((v == "NULL") | (v == ""), F.lit(None).cast("string")).otherwise(v)
        return v

    return F.transform(tokens, value)
