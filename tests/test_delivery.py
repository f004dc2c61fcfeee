"""Delivered CSV lines to typed staging rows, against a hand-written
reference parser on made-up delivery lines."""

from __future__ import annotations

import pytest

from starmart.plans import loads as ld


def reference_records(text: str):
    """Plain state-machine CSV reader: (first line, fields or None when
    malformed).  Quoted fields keep '' for empty, unquoted empty is None."""
    out, line_no, i, n = [], 1, 0, len(text)
    while i <= n:
        start_line = line_no
        fields, ok = [], True
        while True:
            if i < n and text[i] == '"':
                i += 1
                buf = []
                while True:
                    if i >= n:
                        ok = False
                        break
                    ch = text[i]
                    if ch == '"':
                        if i + 1 < n and text[i + 1] == '"':
                            buf.append('"')
                            i += 2
                            continue
                        i += 1
                        break
                    if ch == "\n":
                        line_no += 1
                    buf.append(ch)
                    i += 1
                fields.append("".join(buf))
                if i < n and text[i] not in ",\n":
                    ok = False
                    while i < n and text[i] not in ",\n":
                        i += 1
            else:
                j = i
                while j < n and text[j] not in ",\n":
                    j += 1
                raw = text[i:j]
                if '"' in raw:
                    ok = False
                fields.append(raw if raw else None)
                i = j
            if i < n and text[i] == ",":
                i += 1
                continue
            break
        out.append((start_line, fields if ok else None))
        i += 1
        line_no += 1
        if i > n:
            break
    return out


# made-up delivery: quoted commas, doubled quotes, a quoted line break,
# empty and quoted-empty fields, wrong field counts and bad values
MOVIE_FILE = "\n".join([
    "id,title,year,date_published,duration,country,worldwide_gross_income,languages,production_company",
    'mv0000001,"Salt, Then Rain",2017,2017-03-04,120,USA,$ 2800000000,English,North Pier',
    'mv0000002,"The ""Long"" Field",2018,2018-07-21,808,Argentina,$ 1 250 000,Spanish,',
    'mv0000003,"Two',
    'Lines",2019,,95,"USA, UK",INR 5,"English, Hindi",""',
    "mv0000004,Quiet,2019,2019-02-30,90,USA,NULL,English,NULL",
    "mv0000005,Bad Duration,2019,2019-01-01,abc,USA,,English,X",
    "mv0000006,Too,Many,2019,2019-01-01,90,USA,,English,X",
    "mv0000007,Few,2019",
    "mv00000081234,Long Id,2019,2019-01-01,90,USA,,English,X",
    "mv0000009,Signed,+2019,2019-12-31,-5,USA,,English,X",
])

RATING_FILE = "\n".join([
    "movie_id,avg_rating,total_votes,median_rating",
    "mv0000001,8.4,1200,8",
    "mv0000002,7.25,40,7",
    'mv0000003,"7,5",5,10',
    "mv0000004,100.0,9,1",
    "mv0000005,99.95,9,1",
    "mv0000006,,,",
    "mv0000007,99.94,9,1",
])

NAMES_FILE = "\n".join([
    "id,name,height,date_of_birth,known_for_movies",
    'pn0000001,Alex Moor,190,1970-05-01,"mv0000001,mv0000002"',
    "pn0000002,NULL,180,,",
    'pn0000003,Robin Vale,NULL,"",NULL',
])


def _lines(spark, files: dict[str, str]):
    rows = []
    for name, text in files.items():
        for k, line in enumerate(text.split("\n"), start=1):
            rows.append((name, k, line))
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_records_and_fields_match_reference_parser(spark):
    lines = _lines(spark, {"d/movie.csv": MOVIE_FILE})
    parsed = {r["line_no"]: r for r in ld.parse_kind(lines, "movie.csv").collect()}
    ref = {ln: f for ln, f in reference_records(MOVIE_FILE) if ln > 1}
    assert set(parsed) == set(ref)
    for ln, fields in ref.items():
        row = parsed[ln]
        if fields is None or len(fields) != 9:
            assert not row["ok"]
            continue
        if row["ok"]:
            assert row["id"] == fields[0] and row["title"] == fields[1] and row["production_company"] == fields[8]


def test_movie_load_accepts_and_rejects(spark):
    lines = _lines(spark, {"d/movie.csv": MOVIE_FILE + "\nmv0000010,Null Text,2019,2019-01-01,90,USA,NULL,English,NULL"})
    rows = {r["line_no"]: r for r in ld.parse_kind(lines, "movie.csv").collect()}
    # the text NULL stays text in the film file
    assert rows[12]["ok"] and rows[12]["worldwide_gross_income"] == "NULL" and rows[12]["production_company"] == "NULL"
    assert rows[2]["ok"] and rows[2]["title"] == "Salt, Then Rain"
    assert rows[3]["ok"] and rows[3]["title"] == 'The "Long" Field' and rows[3]["production_company"] is None
    assert rows[4]["ok"] and rows[4]["title"] == "Two\nLines" and rows[4]["production_company"] == ""
    assert rows[4]["date_published"] is None
    assert rows[6]["reason"] == "date_published:not_date"
    assert rows[7]["reason"] == "duration:not_integer"
    assert rows[8]["reason"].startswith("fields:")
    assert rows[9]["reason"].startswith("fields:")
    assert "id:too_long" in rows[10]["reason"]
    assert rows[11]["ok"] and rows[11]["year"] == 2019 and rows[11]["duration"] == -5


def test_ratings_round_half_away_and_range(spark):
    lines = _lines(spark, {"d/ratings.csv": RATING_FILE})
    rows = {r["line_no"]: r for r in ld.parse_kind(lines, "ratings.csv").collect()}
    assert str(rows[3]["avg_rating"]) == "7.3"
    assert rows[4]["reason"] == "avg_rating:not_decimal"
    assert rows[5]["reason"] == "avg_rating:out_of_range"
    assert rows[6]["reason"] == "avg_rating:out_of_range"
    assert rows[7]["ok"] and rows[7]["avg_rating"] is None
    assert rows[8]["ok"] and str(rows[8]["avg_rating"]) == "99.9"


def test_names_null_tokens_and_required_name(spark):
    lines = _lines(spark, {"d/names.csv": NAMES_FILE})
    rows = {r["line_no"]: r for r in ld.parse_kind(lines, "names.csv").collect()}
    assert rows[2]["ok"] and rows[2]["known_for_movies"] == "mv0000001,mv0000002"
    assert rows[3]["reason"] == "name:null"
    assert rows[4]["ok"] and rows[4]["height"] is None and rows[4]["date_of_birth"] is None and rows[4]["known_for_movies"] is None


def test_summary_counts_every_record(spark):
    lines = _lines(spark, {"d/movie.csv": MOVIE_FILE, "d/ratings.csv": RATING_FILE, "d/other.csv": "a,b\n1,2\n3,4"})
    recs = ld.delivery_records(lines)
    parsed = {k: ld.parse_kind(recs, k, already_records=True) for k in ld.FILES}
    got = {r["file_name"]: (r["records"], r["accepted"], r["rejected"]) for r in ld.summary(parsed, recs, lines).collect()}
    assert got["d/movie.csv"] == (9, 4, 5)
    assert got["d/ratings.csv"] == (7, 4, 3)
    assert got["d/other.csv"] == (2, 0, 2)


def test_strict_delivery_load_fails(spark, sf_mid, monkeypatch):
    from starmart import jobs

    with pytest.raises(ld.RejectedRecords):
        jobs.load_delivery_file(spark, sf_mid, "movie.csv", strict=True)
