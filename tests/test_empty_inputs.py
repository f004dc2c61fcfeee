"""Empty inputs give empty, fully typed outputs."""

from __future__ import annotations

from starmart.plans import dashboard as dash
from starmart.plans import loads as ld
from starmart.plans import mart
from starmart.sources.tables import SCHEMAS, STAGING


def test_header_only_delivery_loads_nothing(spark):
    headers = {
        "d/movie.csv": "id,title,year,date_published,duration,country,worldwide_gross_income,languages,production_company",
        "d/ratings.csv": "movie_id,avg_rating,total_votes,median_rating",
    }
    lines = spark.createDataFrame([(f, 1, h) for f, h in headers.items()], "file_name string, line_no long, line string")
    recs = ld.delivery_records(lines)
    parsed = {k: ld.parse_kind(recs, k, already_records=True) for k in ld.FILES}
    assert all(p.count() == 0 for p in parsed.values())
    summary = {r["file_name"]: tuple(r)[1:] for r in ld.summary(parsed, recs, lines).collect()}
    assert summary == {"d/movie.csv": (0, 0, 0), "d/ratings.csv": (0, 0, 0)}


def test_empty_staging_builds_an_empty_mart(spark):
    staging = {name: spark.createDataFrame([], SCHEMAS[name]) for name in STAGING}
    dims = mart.build_dimensions(staging)
    fact = mart.build_fact(staging, dims["dim_genres"])
    assert all(df.count() == 0 for df in dims.values())
    assert fact.count() == 0
    assert [f.name for f in fact.schema.fields][0] == "rating_id"
    rows = dash.dashboard_rows(dims["dim_movies"], dims["dim_directors"], fact)
    assert rows.count() == 0
    assert mart.literal_fact_size(staging).first()["rating_rows"] == 0
