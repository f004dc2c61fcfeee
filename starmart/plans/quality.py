"""Data-quality audits of the staging tables.

The staging tables declare keys, lengths and required columns that nothing
enforces, so these jobs measure them.  Each audit is one or a few
aggregations per table, unioned; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import name_key, split_list, variant_key

# declared keys of the staging tables, in key-column order
PRIMARY_KEYS = {
    "films": ["id"],
    "people": ["id"],
    "film_ratings": ["movie_id"],
    "film_genres": ["movie_id", "genre"],
    "director_credits": ["movie_id", "name_id"],
    "cast_credits": ["movie_id", "name_id", "category"],
}

# declared maximum text lengths in characters
MAX_LENGTHS = {
    "films": {"id": 10, "title": 200, "country": 250, "worldwide_gross_income": 30, "languages": 200, "production_company": 200},
    "people": {"id": 10, "name": 100, "known_for_movies": 100},
    "film_genres": {"movie_id": 10, "genre": 50},
    "film_ratings": {"movie_id": 10},
    "director_credits": {"movie_id": 10, "name_id": 10},
    "cast_credits": {"movie_id": 10, "name_id": 10, "category": 10},
}

# required columns: every declared key column and the person name
REQUIRED = {table: list(cols) + (["name"] if table == "people" else []) for table, cols in PRIMARY_KEYS.items()}

# film and person references and their parents
FOREIGN_KEYS = [
    ("film_genres", "movie_id", "films"),
    ("film_ratings", "movie_id", "films"),
    ("director_credits", "movie_id", "films"),
    ("cast_credits", "movie_id", "films"),
    ("rating_updates", "movie_id", "films"),
    ("director_credits", "name_id", "people"),
    ("cast_credits", "name_id", "people"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by more than one row: (key columns, rows,
    distinct_rows).  Exact repeats and conflicting rows are told apart by
    counting distinct full rows per key."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*key)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .select(*key, "rows", "distinct_rows")
    )


def primary_key_audit(staging: dict[str, DataFrame]) -> DataFrame:
    """Every declared key value occurring in more than one row, per table."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        dup = duplicate_keys(staging[table], key)
        parts.append(dup.select(
            F.lit(table).alias("table_name"),
            F.concat_ws("|", *[F.col(c) for c in key]).alias("key_value"),
            F.col("rows").cast("long").alias("rows"),
            F.col("distinct_rows").cast("long").alias("distinct_rows"),
        ))
    return _union(parts)


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-null reference values without a parent row, with the number of
    child rows holding each.  Child values are counted first (partial
    aggregation), so a value held by many rows costs one row in the join."""
    counts = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(pk).alias("value")).distinct()
    return counts.join(parents, "value", "left_anti")


def foreign_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for child, fk, parent in FOREIGN_KEYS:
        orphans = orphan_keys(tables[child], fk, tables[parent], "id")
        parts.append(orphans.select(F.lit(f"{child}.{fk}").alias("child"), "value", "rows"))
    return _union(parts)


def column_constraint_audit(staging: dict[str, DataFrame]) -> DataFrame:
    """Violations of declared lengths and required columns, counted in one
    aggregate per table."""
    parts = []
    for table, df in staging.items():
        checks = []
        for col, n in MAX_LENGTHS[table].items():
            checks.append((col, "too_long", F.length(F.col(col)) > n))
        for col in REQUIRED[table]:
            checks.append((col, "null", F.col(col).isNull()))
        aggs = [F.count(F.when(cond, F.lit(1))).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
        counted = df.agg(*aggs)
        stack = ", ".join(f"'{col}', '{kind}', c{i}" for i, (col, kind, _) in enumerate(checks))
        long_form = counted.select(
            F.lit(table).alias("table_name"),
            F.expr(f"stack({len(checks)}, {stack}) AS (column_name, violation, rows)"),
        )
        parts.append(long_form.where(F.col("rows") > 0))
    return _union(parts).select("table_name", "column_name", "violation", F.col("rows").cast("long"))


def rating_range_audit(film_ratings: DataFrame) -> DataFrame:
    """Distinct rating rows with values outside the documented scale."""
    bad_avg = (F.col("avg_rating") < 1) | (F.col("avg_rating") > 10)
    bad_median = (F.col("median_rating") < 1) | (F.col("median_rating") > 10)
    bad_votes = F.col("total_votes") < 0
    issue = F.concat_ws(
        ",",
        F.when(bad_avg, F.lit("avg_rating")),
        F.when(bad_median, F.lit("median_rating")),
        F.when(bad_votes, F.lit("total_votes")),
    )
    rows = film_ratings.distinct()
    return rows.where(F.coalesce(bad_avg, F.lit(False)) | F.coalesce(bad_median, F.lit(False)) | F.coalesce(bad_votes, F.lit(False))).select(
        "movie_id", "avg_rating", "total_votes", "median_rating", issue.alias("issue")
    )


def null_token_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per string column of films and people: nulls, empty texts, ``NULL``
    stand-ins and values padded with spaces."""
    parts = []
    for table in ("films", "people"):
        df = tables[table]
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        aggs = []
        for i, c in enumerate(cols):
            v = F.col(c)
            aggs += [
                F.count(F.when(v.isNull(), F.lit(1))).alias(f"n{i}"),
                F.count(F.when(v == "", F.lit(1))).alias(f"e{i}"),
                F.count(F.when(F.upper(F.trim(v)) == "NULL", F.lit(1))).alias(f"t{i}"),
                F.count(F.when(v != F.trim(v), F.lit(1))).alias(f"p{i}"),
            ]
        stack = ", ".join(f"'{c}', n{i}, e{i}, t{i}, p{i}" for i, c in enumerate(cols))
        parts.append(df.agg(*aggs).select(
            F.lit(table).alias("table_name"),
            F.expr(f"stack({len(cols)}, {stack}) AS (column_name, null_rows, empty_rows, null_text_rows, padded_rows)"),
        ))
    return _union(parts)


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows and the most copies of
    one row.  One aggregation by full row, then one global aggregate."""
    parts = []
    for table, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(copies.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.max("_copies"), F.lit(1)).cast("long").alias("worst_copies"),
        ).select(
            F.lit(table).alias("table_name"), "total_rows", "distinct_rows",
            (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"), "worst_copies",
        ))
    return _union(parts)


def namesake_report(people: DataFrame) -> DataFrame:
    """Normalised names carried by two or more person ids."""
    pairs = people.select(name_key("name").alias("name_key"), "id", "name").distinct()
    per_key = pairs.groupBy("name_key").agg(
        F.count_distinct("id").alias("_ids"),
        F.count_distinct("name").alias("spellings"),
    ).where(F.col("_ids") >= 2)
    exact = (
        pairs.join(per_key.select("name_key"), "name_key", "left_semi")
        .groupBy("name_key", "name").agg(F.count_distinct("id").alias("_n"))
        .groupBy("name_key").agg(F.max(F.col("_n") >= 2).alias("exact_collisions"))
    )
    ids = (
        pairs.join(per_key.select("name_key"), "name_key", "left_semi")
        .select("name_key", "id").distinct()
        .groupBy("name_key").agg(F.array_sort(F.collect_list("id")).alias("person_ids"))
    )
    return per_key.join(ids, "name_key").join(exact, "name_key").select(
        "name_key", "person_ids", "spellings", "exact_collisions"
    )


def known_for_check(people: DataFrame, films: DataFrame, director_credits: DataFrame, cast_credits: DataFrame) -> DataFrame:
    """Each person's known-for items checked against the catalogue and the
    person's own credits."""
    items = people.select(
        F.col("id").alias("person_id"), F.explode(split_list("known_for_movies")).alias("movie_id")
    ).distinct()
    catalogue = films.select(F.col("id").alias("movie_id")).distinct().withColumn("in_catalogue", F.lit(True))
    credited = (
        director_credits.select(F.col("name_id").alias("person_id"), "movie_id")
        .unionByName(cast_credits.select(F.col("name_id").alias("person_id"), "movie_id"))
        .distinct()
        .withColumn("credited", F.lit(True))
    )
    return (
        items.join(catalogue, "movie_id", "left")
        .join(credited, ["person_id", "movie_id"], "left")
        .select(
            "person_id", "movie_id",
            F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
            F.coalesce("credited", F.lit(False)).alias("credited"),
        )
    )


def rating_coverage(films: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """Film ids without a rating and rating ids without a film."""
    f = films.groupBy(F.col("id").alias("movie_id")).agg(F.count(F.lit(1)).alias("f_rows"))
    r = film_ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("r_rows"))
    both = f.join(r, "movie_id", "full_outer")
    return both.where(F.col("f_rows").isNull() | F.col("r_rows").isNull()).select(
        "movie_id",
        F.when(F.col("r_rows").isNull(), F.lit("unrated_film")).otherwise(F.lit("orphan_rating")).alias("side"),
        F.coalesce("f_rows", "r_rows").alias("rows"),
    )


def text_variant_report(film_genres: DataFrame, cast_credits: DataFrame) -> DataFrame:
    """Genre and category values that differ only by case or surrounding
    spaces."""
    parts = []
    for column, df, col in (("genre", film_genres, "genre"), ("category", cast_credits, "category")):
        per_value = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("_rows"))
        grouped = per_value.groupBy(variant_key("value").alias("normal_form")).agg(
            F.array_sort(F.collect_list("value")).alias("spellings"),
            F.sum("_rows").alias("rows"),
        ).where(F.size("spellings") >= 2)
        parts.append(grouped.select(F.lit(column).alias("column_name"), "normal_form", "spellings", F.col("rows").cast("long")))
    return _union(parts)


def film_link_completeness(films: DataFrame, film_genres: DataFrame, director_credits: DataFrame, cast_credits: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """Film ids lacking at least one of genre, director, cast or rating."""
    ids = films.select(F.col("id").alias("movie_id")).distinct()

    def has(df: DataFrame, name: str) -> DataFrame:
        return df.select("movie_id").distinct().withColumn(name, F.lit(True))

    out = ids
    for df, name in ((film_genres, "has_genre"), (director_credits, "has_director"), (cast_credits, "has_cast"), (film_ratings, "has_rating")):
        out = out.join(has(df, name), "movie_id", "left")
    flags = ["has_genre", "has_director", "has_cast", "has_rating"]
    out = out.select("movie_id", *[F.coalesce(f, F.lit(False)).alias(f) for f in flags])
    return out.where(~(F.col("has_genre") & F.col("has_director") & F.col("has_cast") & F.col("has_rating")))


def classify_credits(films: DataFrame, people: DataFrame, director_credits: DataFrame, cast_credits: DataFrame) -> DataFrame:
    """Every credit row (repeats included) flagged ok or with the missing
    side: 'film', 'person' or 'film,person'."""
    rows = director_credits.select(
        F.lit("director").alias("credit"), "movie_id", "name_id", F.lit(None).cast("string").alias("category")
    ).unionByName(cast_credits.select(F.lit("cast").alias("credit"), "movie_id", "name_id", "category"))
    film_ids = films.select(F.col("id").alias("movie_id")).distinct().withColumn("_film", F.lit(True))
    person_ids = people.select(F.col("id").alias("name_id")).distinct().withColumn("_person", F.lit(True))
    flagged = rows.join(film_ids, "movie_id", "left").join(person_ids, "name_id", "left")
    film_ok = F.coalesce(F.col("_film"), F.lit(False))
    person_ok = F.coalesce(F.col("_person"), F.lit(False))
    reason = F.when(film_ok & person_ok, F.lit(None).cast("string")).otherwise(
        F.concat_ws(",", F.when(~film_ok, F.lit("film")), F.when(~person_ok, F.lit("person")))
    )
    return flagged.select("credit", "movie_id", "name_id", "category", (film_ok & person_ok).alias("ok"), reason.alias("reason"))


MART_KEYS = {
    "dim_movies": ["movie_id"],
    "dim_directors": ["director_id"],
    "dim_genres": ["genre"],
    "dim_roles": ["role_id", "role_name"],
    "dim_date": ["date_id"],
    "fact_ratings": ["rating_id"],
}


def mart_integrity_audit(mart: dict[str, DataFrame]) -> DataFrame:
    """Checks of a built mart, one row each, also where nothing is wrong:
    key values in more than one row of a table (they multiply joins), fact
    rows without a link to a dimension, and ratings off the scale from 1 to
    10."""
    columns = ["table_name", "column_name", "check_name", "violations"]
    row = lambda table, column, check, n: F.struct(
        F.lit(table).alias(columns[0]), F.lit(column).alias(columns[1]), F.lit(check).alias(columns[2]), n.alias(columns[3])
    )
    found = []
    for table, key in MART_KEYS.items():
        repeated = mart[table].groupBy(*key).agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > 1).alias("n"))
        found.append(repeated.select(row(table, ",".join(key), "repeated_key", F.col("n")).alias("found")))
    fact = mart["fact_ratings"]
    links = [c for c in fact.columns if c.startswith("dim_")]
    counts = fact.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in links],
        F.count_if((F.col("rating") < 1) | (F.col("rating") > 10)).alias("rating"),
    )
    checks = [row("fact_ratings", c, "missing_link", F.col(c)) for c in links]
    checks.append(row("fact_ratings", "rating", "out_of_scale", F.col("rating")))
    found.append(counts.select(F.explode(F.array(*checks)).alias("found")))
    return reduce(DataFrame.unionByName, found).select("found.*")
