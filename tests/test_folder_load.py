"""Loading a folder of CSV files, written here with made-up films."""

from __future__ import annotations

import os

import pytest

from starmart import jobs
from starmart.plans.loads import RejectedRecords

FILES = {
    "day1/movie.csv": 'id,title,year,date,duration,country,gross,languages,company\nm1,"One\nand, two",2001,2001-02-03,+090,Chile,,Spanish,Acme',
    "day2/movie.csv": "header\nm2,Two,2002,2002-02-30,90,Chile,,Spanish,Acme",
    "day1/genre.csv": "header\nm1,Drama\nm1,Drama",
    "day1/ratings.csv": "header\nm1,7.25,10,7",
    "day1/names.csv": "header\np1,Ana,NULL,1970-01-01,",
    "day1/director_mapping.csv": "header\nm1,p1",
    "day1/role_mapping.csv": "header\nm1,p9,actor",
    "day1/notes.csv": "header\nignored,Drama",
}


@pytest.fixture()
def folder(scratch_dir):
    for name, text in FILES.items():
        path = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)
    return scratch_dir


def test_loads_all_files_and_never_doubles_rows(spark, folder):
    expected = sorted([
        ("movies_staging", ("m1", "One\nand, two", "2001", "2001-02-03", "90", "Chile", None, "Spanish", "Acme")),
        ("genres_staging", ("m1", "Drama")),
        ("genres_staging", ("m1", "Drama")),
        ("ratings_staging", ("m1", "7.3", "10", "7")),
        ("names_staging", ("p1", "Ana", None, "1970-01-01", None)),
        ("director_mapping_staging", ("m1", "p1")),
        ("role_mapping_staging", ("m1", "p9", "actor")),
    ], key=str)
    for _ in range(2):
        rows = jobs.load_delivery_folder(spark, folder).collect()
        assert sorted(((r[0], tuple(r[1])) for r in rows), key=str) == expected


def test_builds_the_mart_from_the_files_alone(spark, folder):
    fact = [tuple(r) for r in jobs.mart_from_csv_folder(spark, folder).collect()]
    assert [(int(i), float(r), g, m, str(d), p, role) for i, r, g, m, d, p, role in fact] == [
        (1, 7.3, 1, "m1", "2001-02-03", "p1", None)
    ]
    database = jobs.mart_store(spark, folder, "delivery").database
    assert not spark.catalog.tableExists(f"{database}.films")


def test_a_strict_load_fails_on_a_rejected_record(spark, folder):
    with pytest.raises(RejectedRecords):
        jobs.load_delivery_folder(spark, folder, strict=True)
