"""Runnable jobs: one function per report or table, taking the Spark
session and the folder holding the source tables.

Each job reads the source tables it needs, composes the plans of
:mod:`starmart.plans` and returns a lazy DataFrame.  Jobs whose purpose
includes writing (mart tables, quarantines, cleaned feeds, streaming sinks)
write under the session's shared folder and return what they read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.dates import utc_day
from .plans import analytics as an
from .plans import dashboard as dash
from .plans import estimates as est
from .plans import feed as fd
from .plans import incremental
from .plans import insights as ins
from .plans import literal
from .plans import loads as ld
from .plans import mart
from .plans import network as net
from .plans import quality as qa
from .plans import refresh as rf
from .plans import related
from .runtime import checkpointed, input_tag, shared_root
from .sources.stage import file_lines
from .sources.store import TableStore
from .sources.tables import Sources
from .streaming import feed as sf

# ---------------------------------------------------------------------------
# the mart
# ---------------------------------------------------------------------------


def mart_store(spark: SparkSession, data_dir: str, purpose: str = "film_mart") -> TableStore:
    """The mart database for one input folder, under the shared folder."""
    tag = input_tag(data_dir)
    return TableStore(spark, f"{shared_root(spark)}/{purpose}/{tag}", f"{purpose}_{tag}")


def dim_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct film rows over all nine columns; ``id`` becomes ``movie_id``."""
    src = Sources(spark, data_dir)
    return mart_store(spark, data_dir).write("dim_movies", mart.dim_movies(src.films))


def dim_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct person rows of people with at least one directing credit."""
    src = Sources(spark, data_dir)
    return mart_store(spark, data_dir).write("dim_directors", mart.dim_directors(src.people, src.director_credits))


def dim_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numbered row per distinct genre text (exact), ids 1..N in code-point order of the genre."""
    src = Sources(spark, data_dir)
    return mart_store(spark, data_dir).write("dim_genres", mart.dim_genres(src.film_genres))


def dim_genres_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film-genre row numbered 1..N in genre order, repeats included."""
    src = Sources(spark, data_dir)
    store = mart_store(spark, data_dir, "film_mart_literal")
    return store.write("dim_genres", mart.dim_genres_literal(src.film_genres))


def dim_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (person, credit category) pairs with the person's attributes."""
    src = Sources(spark, data_dir)
    return mart_store(spark, data_dir).write("dim_roles", mart.dim_roles(src.people, src.cast_credits))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null release dates with day, month and calendar year."""
    src = Sources(spark, data_dir)
    return mart_store(spark, data_dir).write("dim_date", mart.dim_date(src.films))


def fact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rating fact with a gap-free ``rating_id``, written as a mart table."""
    src = Sources(spark, data_dir)
    return mart_store(spark, data_dir).write("fact_ratings", mart.build_fact(src.staging()))


def build_film_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the five dimensions and the conformed fact, then
    report the row count of each written table."""
    src = Sources(spark, data_dir)
    store = mart_store(spark, data_dir)
    return write_mart(spark, store, src.staging())


def write_mart(spark: SparkSession, store: TableStore, staging: dict[str, DataFrame]) -> DataFrame:
    """Stage the inputs, write the five dimensions (as concurrent jobs) and then the fact, drop the
    staging views and return row counts read back."""
    store.ensure_database()
    for name, df in staging.items():
        store.stage(name, df)
    staged = {name: spark.table(store.staging_view(name)) for name in staging}
    dims = mart.build_dimensions(staged)
    # the five dimensions are independent: write them as concurrent jobs
    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        futures = {name: pool.submit(store.write, name, df) for name, df in dims.items()}
        written = {name: f.result() for name, f in futures.items()}
    written["fact_ratings"] = store.write("fact_ratings", mart.build_fact(staged, written["dim_genres"]))
    store.drop_staging(list(staging))
    return _counts(spark, written)


def _counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, counted from what was written."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# dashboard charts
# ---------------------------------------------------------------------------


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country values with the most film rows; lists are not split and null is a group of its own."""
    return dash.top_countries(mart.dim_movies(Sources(spark, data_dir).films))


def longest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest films with a known duration."""
    return dash.longest_movies(mart.dim_movies(Sources(spark, data_dir).films))


def top_grossing_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with the highest worldwide gross stated in US dollars; logs how many dollar amounts
    did not parse."""
    movies = mart.dim_movies(Sources(spark, data_dir).films)
    dash.report_unparsable_usd(movies)
    return dash.top_grossing_usd(movies)


def tallest_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tallest distinct (name, height) pairs among directors."""
    src = Sources(spark, data_dir)
    return dash.tallest_directors(mart.dim_directors(src.people, src.director_credits))


def most_prolific_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director names with the most distinct catalogued, rated films, computed without building the
    fact."""
    src = Sources(spark, data_dir)
    return dash.most_prolific_directors_from_staging(src.films, src.people, src.film_ratings, src.director_credits)


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, compute the five charts from the written mart tables
    only, and write them as one report table."""
    store = mart_store(spark, data_dir)
    write_mart(spark, store, Sources(spark, data_dir).staging())
    report = dash.dashboard_rows(store.read("dim_movies"), store.read("dim_directors"), store.read("fact_ratings"))
    return store.write("dashboard_report", report)




# ---------------------------------------------------------------------------
# analytical reports
# ---------------------------------------------------------------------------


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rated films, their mean rating and the best rating."""
    src = Sources(spark, data_dir)
    return an.genre_rating_summary(src.film_genres, src.film_ratings)


def country_counts_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per single country after splitting the country lists."""
    return an.country_counts_split(Sources(spark, data_dir).films)


def language_counts_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per language, and films where it is the first listed language."""
    return an.language_counts_split(Sources(spark, data_dir).films)


def director_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per director id: films, rated films, mean rating and total votes."""
    src = Sources(spark, data_dir)
    return an.director_rating_summary(src.people, src.director_credits, src.film_ratings)


def top_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-rated films among those with at least ``min_votes`` votes."""
    src = Sources(spark, data_dir)
    return an.top_rated_films(src.films, src.film_ratings)


def top_films_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k highest-rated films of each genre."""
    src = Sources(spark, data_dir)
    return an.top_films_per_genre(src.film_genres, src.film_ratings)


def director_cast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director and cast member pairs with the most shared films."""
    src = Sources(spark, data_dir)
    return an.director_cast_pairs(src.director_credits, src.cast_credits)


def director_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last release year of each director and active years."""
    src = Sources(spark, data_dir)
    return an.director_career_span(src.director_credits, src.films)


def cast_category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of actress credits among actor and actress credits per year."""
    src = Sources(spark, data_dir)
    return an.cast_category_share_by_year(src.cast_credits, src.films)


def usd_revenue_all_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct film row with its parsed dollar revenue and status."""
    return an.usd_revenue_all_films(Sources(spark, data_dir).films)


def gross_currency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film rows per currency prefix of the gross text, with the number of rows that parse as
    dollars."""
    return an.gross_currency_breakdown(Sources(spark, data_dir).films)


def revenue_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean dollar gross per film-row year (null year included)."""
    return an.revenue_by_release_year(Sources(spark, data_dir).films)


def films_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct films per year, those with a release date, and the mean duration over distinct
    (film, duration) pairs."""
    return an.films_per_year(Sources(spark, data_dir).films)


def top_production_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production companies with the most distinct films."""
    return an.top_production_companies(Sources(spark, data_dir).films)


def rating_rollup_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated-film counts and mean rating by (genre, year), by genre and in total."""
    src = Sources(spark, data_dir)
    return an.rating_rollup_genre_year(src.films, src.film_genres, src.film_ratings)


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films sharing each unordered pair of different genres."""
    return an.genre_cooccurrence(Sources(spark, data_dir).film_genres)


def busiest_cast_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """People credited in the cast of the most distinct films."""
    src = Sources(spark, data_dir)
    return an.busiest_cast_members(src.cast_credits, src.people)


def director_age_at_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each director on the release date of each film they directed, where both dates are
    known and unambiguous."""
    src = Sources(spark, data_dir)
    return an.director_age_at_release(src.people, src.films, src.director_credits)


def duration_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duration statistics per genre over distinct (film, duration) pairs."""
    src = Sources(spark, data_dir)
    return an.duration_by_genre(src.films, src.film_genres)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rating rows per whole-point band and median rating."""
    return an.rating_histogram(Sources(spark, data_dir).film_ratings)


def vote_weighted_rating_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote-weighted mean rating per single country."""
    src = Sources(spark, data_dir)
    return an.vote_weighted_rating_by_country(src.films, src.film_ratings)


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title keys carried by two or more distinct film ids."""
    return an.title_collisions(Sources(spark, data_dir).films)


def director_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per director, the films in each genre and their share of the director's films."""
    src = Sources(spark, data_dir)
    return ins.director_genre_profile(src.films, src.people, src.film_genres, src.film_ratings, src.director_credits)


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, how its share of films and its films' ratings change over the years."""
    src = Sources(spark, data_dir)
    return ins.genre_trends(src.films, src.film_genres, src.film_ratings)


def director_success_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly height, birth year, output and genre range of directors go with their ratings."""
    src = Sources(spark, data_dir)
    return ins.director_success_traits(src.people, src.director_credits, src.film_ratings, src.film_genres)


def film_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free integer key per distinct film id, in id order."""
    return an.film_surrogate_keys(Sources(spark, data_dir).films)


def denormalized_film_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per film id: title, year, genres, director names, cast size and best rating."""
    src = Sources(spark, data_dir)
    profile = an.denormalized_film_profile(
        src.films, src.people, src.film_genres, src.film_ratings, src.director_credits, src.cast_credits
    )
    return mart_store(spark, data_dir).write("film_profile", profile)


# ---------------------------------------------------------------------------
# data-quality audits
# ---------------------------------------------------------------------------


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared key value occurring in more than one row, per table."""
    return qa.primary_key_audit(Sources(spark, data_dir).staging())


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film and person references without a parent row, per reference column."""
    src = Sources(spark, data_dir)
    tables = src.staging()
    tables["rating_updates"] = src.rating_updates
    return qa.foreign_key_audit(tables)


def column_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of declared lengths and required columns, counted in one aggregate per table."""
    return qa.column_constraint_audit(Sources(spark, data_dir).staging())


def rating_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rating rows with values outside the documented scale."""
    return qa.rating_range_audit(Sources(spark, data_dir).film_ratings)


def null_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per string column of films and people: nulls, empty texts, ``NULL`` stand-ins and values
    padded with spaces."""
    return qa.null_token_audit(Sources(spark, data_dir).staging())


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows and the most copies of one row."""
    src = Sources(spark, data_dir)
    tables = src.staging()
    tables["rating_updates"] = src.rating_updates
    return qa.duplicate_row_report(tables)


def namesake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised names carried by two or more person ids."""
    return qa.namesake_report(Sources(spark, data_dir).people)


def known_for_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's known-for items checked against the catalogue and the person's own credits."""
    src = Sources(spark, data_dir)
    return qa.known_for_check(src.people, src.films, src.director_credits, src.cast_credits)


def rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ids without a rating and rating ids without a film."""
    src = Sources(spark, data_dir)
    return qa.rating_coverage(src.films, src.film_ratings)


def text_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre and category values that differ only by case or surrounding spaces."""
    src = Sources(spark, data_dir)
    return qa.text_variant_report(src.film_genres, src.cast_credits)


def film_link_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ids lacking at least one of genre, director, cast or rating."""
    src = Sources(spark, data_dir)
    return qa.film_link_completeness(src.films, src.film_genres, src.director_credits, src.cast_credits, src.film_ratings)


def mart_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart and check the written tables: repeated keys, missing links, ratings off the scale."""
    build_film_mart(spark, data_dir)
    store = mart_store(spark, data_dir)
    return qa.mart_integrity_audit({name: store.read(name) for name in mart.MART_TABLES})


def quarantine_orphan_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every credit row; write accepted credits and quarantined credits
    (with the reason) as two tables; return all flagged rows."""
    src = Sources(spark, data_dir)
    store = mart_store(spark, data_dir, "credit_quarantine")
    flagged = qa.classify_credits(src.films, src.people, src.director_credits, src.cast_credits)
    written = store.write("classified_credits", flagged)
    store.write("accepted_credits", written.where(F.col("ok")).drop("reason"))
    store.write("quarantined_credits", written.where(~F.col("ok")))
    return written.select("credit", "movie_id", "name_id", "category", "ok", "reason")


# ---------------------------------------------------------------------------
# rating feed (batch)
# ---------------------------------------------------------------------------


def dedupe_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed without re-delivered copies, partitioned by UTC event
    day, and return it read back."""
    feed = Sources(spark, data_dir).rating_updates
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = mart_store(spark, data_dir, "rating_feed")
    written = store.write("snapshots", fd.dedupe_for_write(feed, parts), partition_by=["event_day"])
    return written.select(*fd.SNAPSHOT_COLUMNS)


def ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's snapshot as known at ``as_of`` (UTC): the eligible row with the greatest
    (updated_at, update_id), where eligible rows have both happened and arrived by then."""
    return fd.ratings_as_of(Sources(spark, data_dir).rating_updates)


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging ratings with the newest snapshot of each film merged in,
    written as the ratings table.  A rerun gives the same table, or takes up
    what has changed in its input."""
    src = Sources(spark, data_dir)
    store = mart_store(spark, data_dir, "ratings_table")
    return store.swap("film_ratings", fd.upsert_ratings(src.film_ratings, src.rating_updates))


def monthly_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end ratings of every film, carried forward through months without news."""
    feed = Sources(spark, data_dir).rating_updates
    month = F.trunc(utc_day("updated_at"), "month")
    last = feed.agg(F.max(month).alias("last")).first()["last"]
    return ins.monthly_rating_history(fd.distinct_snapshots(feed).withColumn("month", month), F.lit(last).cast("date"))


def vote_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes gained since each film's previous snapshot in event time."""
    return fd.vote_velocity(Sources(spark, data_dir).rating_updates)


# ---------------------------------------------------------------------------
# estimates
# ---------------------------------------------------------------------------


def approx_films_per_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct films per director id (HLL sketch per id)."""
    return est.approx_films_per_director(Sources(spark, data_dir).director_credits)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of duration per genre over the distinct (film, duration)
    pairs of its films; exact film counts."""
    src = Sources(spark, data_dir)
    return est.approx_duration_quantiles(src.films, src.film_genres)


def approx_daily_active_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: estimated distinct films and exact distinct snapshots."""
    return est.approx_daily_active_films(Sources(spark, data_dir).rating_updates)


def approx_busiest_feed_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films holding at least ``support`` of all distinct snapshots, with an estimate within ``eps``
    of all snapshots of the true count."""
    return est.approx_busiest_feed_films(Sources(spark, data_dir).rating_updates)


# ---------------------------------------------------------------------------
# collaboration network
# ---------------------------------------------------------------------------


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person id: the smallest person id of its connected component and the number of people in
    it."""
    src = Sources(spark, data_dir)
    return net.collaboration_components(src.director_credits, src.cast_credits)


def separation_from_top_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees of separation of every reachable person from the most prolific director through
    shared films."""
    src = Sources(spark, data_dir)
    return net.separation_from_top_director(src.director_credits, src.cast_credits)


def collaboration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of people and films over the credit graph."""
    src = Sources(spark, data_dir)
    return net.collaboration_rank(src.director_credits, src.cast_credits)


# ---------------------------------------------------------------------------
# delivery loads
# ---------------------------------------------------------------------------


def load_delivery_file(spark: SparkSession, data_dir: str, kind: str, strict: bool = False) -> DataFrame:
    """Parse one kind of delivered file, quarantine rejected records (file,
    line, reason, record), fail in strict mode when any record is rejected,
    and write the accepted rows as the typed staging table."""
    src = Sources(spark, data_dir)
    store = mart_store(spark, data_dir, "delivery")
    spec = ld.FILES[kind]
    parsed = checkpointed(ld.parse_kind(src.source_lines, kind))
    store.write(f"quarantine_{spec.table}", parsed.where(~F.col("ok")).select("file_name", "line_no", "reason", "record"))
    if strict:
        rejected = parsed.where(~F.col("ok")).limit(1).count()
        if rejected:
            raise ld.RejectedRecords(f"{kind}: records were rejected; see quarantine_{spec.table}")
    return store.write(spec.table, parsed.where(F.col("ok")).select(*ld.staging_columns(kind)))


def load_movie_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed film staging rows from every delivered ``movie.csv``; rejects are quarantined."""
    return load_delivery_file(spark, data_dir, "movie.csv")


def load_names_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed person staging rows from every delivered ``names.csv`` (``NULL`` and empty read as null)."""
    return load_delivery_file(spark, data_dir, "names.csv")


def load_ratings_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating staging rows from every delivered ``ratings.csv``."""
    return load_delivery_file(spark, data_dir, "ratings.csv")


def load_genre_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film-genre staging rows from every delivered ``genre.csv``."""
    return load_delivery_file(spark, data_dir, "genre.csv")


def load_director_mapping_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film-director staging rows from every delivered ``director_mapping.csv``."""
    return load_delivery_file(spark, data_dir, "director_mapping.csv")


def load_role_mapping_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film-cast staging rows from every delivered ``role_mapping.csv``."""
    return load_delivery_file(spark, data_dir, "role_mapping.csv")


def load_delivery(spark: SparkSession, data_dir: str, strict: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load all six files of a delivery.  Returns the accepted staging
    tables by table name and the per-file summary."""
    return load_lines(mart_store(spark, data_dir, "delivery"), Sources(spark, data_dir).source_lines, strict)


def load_lines(store: TableStore, lines: DataFrame, strict: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load the files whose numbered text lines are ``lines`` into ``store``:
    six typed staging tables and a quarantine of rejected records.  A strict
    load with a rejected record fails before it writes a staging table."""
    recs = checkpointed(ld.delivery_records(lines))
    parsed = {kind: checkpointed(ld.parse_kind(recs, kind, already_records=True)) for kind in ld.FILES}
    rejected_all = []
    for kind, p in parsed.items():
        table = ld.FILES[kind].table
        rejected_all.append(p.where(~F.col("ok")).select("file_name", "line_no", "reason", "record"))
    unknown = recs.where(F.col("kind").isNull()).select(
        "file_name", "line_no", F.lit("unknown_file").alias("reason"), "record"
    )
    quarantine = rejected_all[0]
    for q in rejected_all[1:] + [unknown]:
        quarantine = quarantine.unionByName(q)
    store.write("quarantine", quarantine)
    if strict and quarantine.limit(1).count():
        raise ld.RejectedRecords("the delivery has rejected records; see the quarantine table")
    accepted = {}
    for kind, p in parsed.items():
        table = ld.FILES[kind].table
        accepted[table] = store.write(table, p.where(F.col("ok")).select(*ld.staging_columns(kind)))
    return accepted, ld.summary(parsed, recs, lines)


def delivery_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six files of the delivery and report records, accepted and rejected per file."""
    _, summary = load_delivery(spark, data_dir)
    return summary


def load_delivery_folder(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Load every CSV file below ``folder`` into the six staging tables and
    return all accepted records as (staging_table, fields)."""
    accepted, _ = load_lines(mart_store(spark, folder, "delivery"), file_lines(spark, folder), strict)
    return ld.typed_fields(accepted)


def load_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files below ``folder`` that are new or have changed since the
    last load, and return the ledger of all loaded files."""
    store = mart_store(spark, folder, "delivery_ledger")
    return incremental.load_new_files(store, folder).select("file_name", "bytes", "sha256", "accepted")


def mart_from_csv_folder(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Load every CSV file below ``folder``, build the five dimensions and
    the rating fact from the accepted records alone, then drop the staging
    tables.  Returns the written fact."""
    loaded = mart_store(spark, folder, "delivery")
    accepted, _ = load_lines(loaded, file_lines(spark, folder), strict)
    store = mart_store(spark, folder)
    write_mart(spark, store, accepted)
    loaded.drop(list(accepted))
    return store.read("fact_ratings")


# ---------------------------------------------------------------------------
# refreshes
# ---------------------------------------------------------------------------


def delivered_tables(
    spark: SparkSession, data_dir: str, tables: list[str] | None = None, materialize: bool = False
) -> dict[str, DataFrame]:
    """Accepted delivery rows per staging table, as the load jobs accept
    them, without writing quarantines.  The delivered records are
    assembled once (checkpointed) and each requested file kind is parsed
    from them lazily."""
    wanted = tables or [spec.table for spec in ld.FILES.values()]
    recs = checkpointed(ld.delivery_records(Sources(spark, data_dir).source_lines))
    out = {}
    for kind, spec in ld.FILES.items():
        if spec.table in wanted:
            parsed = ld.parse_kind(recs, kind, already_records=True)
            accepted = parsed.where(F.col("ok")).select(*ld.staging_columns(kind))
            out[spec.table] = checkpointed(accepted) if materialize else accepted
    return out


def scd0_movie_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add delivered films to the film dimension; existing rows never
    change.  Written to the unpublished slot, then published."""
    src = Sources(spark, data_dir)
    delivered = delivered_tables(spark, data_dir, ["films"])
    store = mart_store(spark, data_dir, "film_mart_refresh")
    return store.swap("dim_movies", rf.refresh_movies(mart.dim_movies(src.films), delivered["films"]))


def scd1_people_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite person rows with delivered values and add new people."""
    src = Sources(spark, data_dir)
    delivered = delivered_tables(spark, data_dir, ["people"])
    store = mart_store(spark, data_dir, "film_mart_refresh")
    return store.swap("people", rf.refresh_people(src.people, delivered["people"]))


def scd0_genre_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre lookup extended by the delivery's new genres; ids continue after the current maximum."""
    src = Sources(spark, data_dir)
    delivered = delivered_tables(spark, data_dir, ["film_genres"])
    return rf.refresh_genres(mart.dim_genres(src.film_genres), delivered["film_genres"])


def scd0_date_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension extended by the release dates of delivered films."""
    src = Sources(spark, data_dir)
    delivered = delivered_tables(spark, data_dir, ["films"])
    return rf.refresh_dates(mart.dim_date(src.films), delivered["films"])


def mart_before_changes(store: TableStore, staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five dimensions and the unnumbered fact rows (``fact_rows``), written
    to ``store``: what later changes start from."""
    built = {name: store.write(name, df) for name, df in mart.build_dimensions(staging).items()}
    return built | {"fact_rows": store.write("fact_rows", mart.build_fact_rows(staging, built["dim_genres"]))}


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What applying the delivery changes in the mart: per table, rows
    before and after, rows added and removed."""
    staging = Sources(spark, data_dir).staging()
    built = mart_before_changes(mart_store(spark, data_dir, "film_mart_changes"), staging)
    delivered = delivered_tables(spark, data_dir, materialize=True)
    after_store = mart_store(spark, data_dir, "film_mart_changes_after")
    refreshed = rf.refreshed_mart(staging, built, delivered, after_store.write)
    return rf.mart_changes(built, refreshed)


def refresh_film_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, apply the delivery, publish the refreshed tables and
    report their row counts.  The mart before the delivery has a store of its
    own, so published tables are only ever replaced by refreshed ones."""
    staging = Sources(spark, data_dir).staging()
    built = mart_before_changes(mart_store(spark, data_dir, "film_mart_before_refresh"), staging)
    delivered = delivered_tables(spark, data_dir, materialize=True)
    store = mart_store(spark, data_dir, "film_mart_refresh")
    written = rf.refreshed_mart(staging, built, delivered, store.swap)
    return _counts(spark, {name: written[name] for name in mart.MART_TABLES})


# ---------------------------------------------------------------------------
# streams over the rating feed
# ---------------------------------------------------------------------------


def _stream_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Run a feed stream job over the feed files in ``data_dir`` until all
    available input is processed; progress lives in a checkpoint under the
    shared folder, so a rerun or restart continues where it stopped."""
    base = f"{shared_root(spark)}/streams/{input_tag(data_dir)}/{name}"
    stream = sf.feed_stream(spark, data_dir, "rating_updates*.parquet")
    return sf.run_stream_job(stream, name, f"{base}/table", f"{base}/checkpoint")


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: each film's current snapshot, upserted into a current-ratings table."""
    return _stream_job(spark, data_dir, "latest_ratings")


def stream_daily_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: snapshots, most votes and rating range per film and UTC event day."""
    return _stream_job(spark, data_dir, "daily_activity")


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: per UTC arrival day, snapshots arrived, those over a day late and the largest delay."""
    return _stream_job(spark, data_dir, "arrival_lateness")


def stream_hot_film_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: each film's activity bursts (gaps over six hours start a new burst)."""
    return _stream_job(spark, data_dir, "film_bursts")


def literal_fact_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the fact table in the literal build of the model,
    computed from per-film factors instead of building it."""
    return mart.literal_fact_size(Sources(spark, data_dir).staging())


def literal_fact_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which range of ``rating_id`` each rated film takes up in the literal
    build of the fact, computed without building it."""
    return literal.film_ranges(literal.factorise(Sources(spark, data_dir).staging()))


def literal_fact_page(spark: SparkSession, data_dir: str, first: int = 1, last: int = 10_000) -> DataFrame:
    """One page of the fact of the literal model: its rows from ``first`` to
    ``last`` by ``rating_id``, computed without building the others."""
    return literal.fact_rows(literal.factorise(Sources(spark, data_dir).staging()), first, last)


def related_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five films that share most people, then most genres, with each film."""
    src = Sources(spark, data_dir)
    return related.related_films(src.films, src.film_genres, [src.director_credits, src.cast_credits])
