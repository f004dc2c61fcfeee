"""Loading a delivery of six CSV files into typed staging tables.

Each delivered file binds its fields by position to one staging table.  A
record is accepted when it has the table's field count and every field
converts to its declared type and length; otherwise it is quarantined with
its file, first line and the reasons.  Conversion never raises: integers
must be optionally signed digit runs, dates real ``yyyy-MM-dd`` dates and
ratings plain decimals, each checked by pattern before a ``try_cast``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.delivery import field_values, is_well_formed, records, split_fields
from ..sources.tables import SCHEMAS

INTEGER = r"^[+-]?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


@dataclass(frozen=True)
class Column_:
    name: str
    kind: str  # text, long, date, rating
    max_len: int | None = None
    required: bool = False


@dataclass(frozen=True)
class FileSpec:
    file: str
    table: str
    columns: list[Column_] = field(default_factory=list)
    null_tokens: bool = False  # NULL and empty text read as null


def _text(name: str, n: int, required: bool = False) -> Column_:
    return Column_(name, "text", n, required)


# delivered files, their staging tables and field layouts in file order
FILES = {
    "movie.csv": FileSpec("movie.csv", "films", [
        _text("id", 10, True), _text("title", 200), Column_("year", "long"), Column_("date_published", "date"),
        Column_("duration", "long"), _text("country", 250), _text("worldwide_gross_income", 30),
        _text("languages", 200), _text("production_company", 200),
    ]),
    "names.csv": FileSpec("names.csv", "people", [
        _text("id", 10, True), _text("name", 100, True), Column_("height", "long"), Column_("date_of_birth", "date"),
        _text("known_for_movies", 100),
    ], null_tokens=True),
    "ratings.csv": FileSpec("ratings.csv", "film_ratings", [
        _text("movie_id", 10, True), Column_("avg_rating", "rating"), Column_("total_votes", "long"),
        Column_("median_rating", "long"),
    ]),
    "genre.csv": FileSpec("genre.csv", "film_genres", [_text("movie_id", 10, True), _text("genre", 50, True)]),
    "director_mapping.csv": FileSpec("director_mapping.csv", "director_credits", [
        _text("movie_id", 10, True), _text("name_id", 10, True),
    ]),
    "role_mapping.csv": FileSpec("role_mapping.csv", "cast_credits", [
        _text("movie_id", 10, True), _text("name_id", 10, True), _text("category", 10, True),
    ]),
}

# what each file's staging table is called in reports on a whole delivery
STAGING_NAMES = {
    "movie.csv": "movies_staging",
    "names.csv": "names_staging",
    "ratings.csv": "ratings_staging",
    "genre.csv": "genres_staging",
    "director_mapping.csv": "director_mapping_staging",
    "role_mapping.csv": "role_mapping_staging",
}


class RejectedRecords(Exception):
    """Raised by a strict load when any record is rejected."""


def _convert(col: Column_, v: Column) -> tuple[Column, Column]:
    """(typed value, problem text or null) for one field value."""
    if col.kind == "text":
        value = v
        problem = F.when(F.length(v) > col.max_len, F.lit("too_long")) if col.max_len else F.lit(None)
    elif col.kind == "long":
        value = F.when(v.rlike(INTEGER), v.try_cast("long"))
        problem = F.when(v.isNotNull() & value.isNull(), F.lit("not_integer"))
    elif col.kind == "date":
        value = F.when(v.rlike(ISO_DATE), F.try_to_date(v, "yyyy-MM-dd"))
        problem = F.when(v.isNotNull() & value.isNull(), F.lit("not_date"))
    elif col.kind == "rating":
        # only the second fraction digit decides how a rating rounds
        digits = F.when(v.rlike(PLAIN_DECIMAL), F.regexp_replace(v, r"(\.[0-9]{2})[0-9]+", "$1"))
        rounded = F.round(digits.try_cast("decimal(38,2)"), 1)
        value = F.when(F.abs(rounded) <= F.lit(99.9), rounded.cast("decimal(3,1)"))
        problem = (
            F.when(v.isNotNull() & rounded.isNull(), F.lit("not_decimal"))
            .when(v.isNotNull() & value.isNull(), F.lit("out_of_range"))
        )
    else:
        raise ValueError(col.kind)
    if col.required:
        problem = F.when(v.isNull(), F.lit("null")).otherwise(problem)
    return value, problem


def parse_file_records(recs: DataFrame, spec: FileSpec) -> DataFrame:
    """Validate and type the records (header excluded) of one file kind.

    Returns the staging columns plus ``file_name``, ``line_no``, ``ok``,
    ``reason`` and the raw ``record``.
    """
    tokens = F.when(is_well_formed(F.col("record")), split_fields(F.col("record")))
    values = field_values(F.col("_tokens"), spec.null_tokens)
    base = recs.select("file_name", "line_no", "record", tokens.alias("_tokens")).withColumn("_values", values)
    n = len(spec.columns)
    shape = (
        F.when(F.col("record").isNull(), F.lit("record_too_long"))
        .when(F.col("_tokens").isNull(), F.lit("malformed"))
        .when(F.size("_values") != n, F.concat(F.lit("fields:"), F.size("_values").cast("string")))
    )
    typed, problems = [], []
    for i, col in enumerate(spec.columns):
        value, problem = _convert(col, F.col("_values")[i])
        typed.append((col.name, value.cast(SCHEMAS[spec.table][col.name].dataType)))
        problems.append(F.when(problem.isNotNull(), F.concat(F.lit(col.name + ":"), problem)))
    reason = F.coalesce(shape, F.nullif(F.concat_ws(",", *problems), F.lit("")))
    return base.select(
        "file_name", "line_no", "record",
        *[F.when(shape.isNull(), value).alias(name) for name, value in typed],
        reason.alias("reason"),
    ).withColumn("ok", F.col("reason").isNull())


def delivery_records(source_lines: DataFrame) -> DataFrame:
    """All records after each file's header line, with the file kind: the
    name after the last '/' of a path (null for unknown kinds)."""
    recs = records(source_lines.where(F.col("line_no") > 1))
    kinds = [F.when(F.col("file_name").endswith(f"/{name}"), name) for name in FILES]
    return recs.withColumn("kind", F.coalesce(*kinds))


def parse_kind(source_lines_or_records: DataFrame, kind: str, already_records: bool = False) -> DataFrame:
    recs = source_lines_or_records if already_records else delivery_records(source_lines_or_records)
    return parse_file_records(recs.where(F.col("kind") == kind).drop("kind"), FILES[kind])


def staging_columns(kind: str) -> list[str]:
    return [c.name for c in FILES[kind].columns]


def typed_fields(accepted: dict[str, DataFrame]) -> DataFrame:
    """The accepted rows of all staging tables in one table: the name of the
    table and its typed values in file order, written as text."""
    parts = []
    for kind, spec in FILES.items():
        values = F.array(*[F.col(c).cast("string") for c in staging_columns(kind)])
        parts.append(accepted[spec.table].select(F.lit(STAGING_NAMES[kind]).alias("staging_table"), values.alias("fields")))
    return reduce(DataFrame.unionByName, parts)


def summary(parsed: dict[str, DataFrame], recs: DataFrame, source_lines: DataFrame) -> DataFrame:
    """Per file: records after the header, accepted and rejected.  Files of
    an unknown kind count every record as rejected."""
    per_kind = [p.select("file_name", "ok") for p in parsed.values()]
    unknown = recs.where(F.col("kind").isNull()).select("file_name", F.lit(False).alias("ok"))
    allrows = reduce(lambda a, b: a.unionByName(b), per_kind + [unknown])
    counts = allrows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("ok"), F.lit(1))).alias("accepted"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("rejected"),
    )
    files = source_lines.select("file_name").distinct()
    zero = F.lit(0).cast("long")
    return files.join(counts, "file_name", "left").select(
        "file_name",
        F.coalesce("records", zero).alias("records"),
        F.coalesce("accepted", zero).alias("accepted"),
        F.coalesce("rejected", zero).alias("rejected"),
    )
