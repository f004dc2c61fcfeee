"""Staging tables of the film catalogue and the rating snapshot feed.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reading
with a declared schema avoids footer inference over many files and pins the
types the rest of the library relies on (64-bit integers, decimal ratings,
dates and UTC timestamps).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FILMS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("date_published", T.DateType()),
    T.StructField("duration", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("worldwide_gross_income", T.StringType()),
    T.StructField("languages", T.StringType()),
    T.StructField("production_company", T.StringType()),
])

PEOPLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("height", T.LongType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("known_for_movies", T.StringType()),
])

FILM_GENRES = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("genre", T.StringType()),
])

FILM_RATINGS = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("avg_rating", T.DecimalType(3, 1)),
    T.StructField("total_votes", T.LongType()),
    T.StructField("median_rating", T.LongType()),
])

DIRECTOR_CREDITS = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("name_id", T.StringType()),
])

CAST_CREDITS = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("name_id", T.StringType()),
    T.StructField("category", T.StringType()),
])

RATING_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("avg_rating", T.DecimalType(3, 1)),
    T.StructField("total_votes", T.LongType()),
    T.StructField("median_rating", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SOURCE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "films": FILMS,
    "people": PEOPLE,
    "film_genres": FILM_GENRES,
    "film_ratings": FILM_RATINGS,
    "director_credits": DIRECTOR_CREDITS,
    "cast_credits": CAST_CREDITS,
    "rating_updates": RATING_UPDATES,
    "source_lines": SOURCE_LINES,
}

STAGING = ("films", "people", "film_genres", "film_ratings", "director_credits", "cast_credits")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Sources:
    """Lazy accessors for the source tables under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def staging(self) -> dict[str, DataFrame]:
        return {name: read_table(self.spark, self.data_dir, name) for name in STAGING}
