"""Feed sequence jobs against pandas brute force on made-up snapshots that
cross time-bucket boundaries, repeat update ids and arrive late."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from starmart.operators.sequence import runs, with_previous
from starmart.plans import feed as fd
from starmart.sources.tables import RATING_UPDATES

UTC = dt.timezone.utc


def _feed(spark, n=400, seed=11):
    # made-up snapshots: one busy film, a few quiet ones, repeats and late rows
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows, uid = [], 0
    for _ in range(n):
        uid += 1
        film = "hot" if rng.random() < 0.5 else rng.choice(["a", "b", "c"])
        t = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 5))
        votes = rng.choice([None, rng.randint(0, 10_000)])
        late = dt.timedelta(days=rng.choice([0, 0, 0, 3]))
        row = (uid, film, None, votes, None, t, t + late + dt.timedelta(seconds=5))
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    return spark.createDataFrame(rows, RATING_UPDATES), rows


def test_with_previous_matches_lag(spark):
    df, rows = _feed(spark)
    snaps = fd.distinct_snapshots(df).select("update_id", "movie_id", "updated_at", "total_votes")
    got = {r["update_id"]: (r["prev_update_id"], r["prev_total_votes"]) for r in
           with_previous(snaps, "movie_id", "updated_at", "update_id", ["total_votes"], bucket_micros=3_600_000_000 * 7).collect()}
    pdf = pd.DataFrame(list(dict.fromkeys(rows)), columns=[f.name for f in RATING_UPDATES.fields]).sort_values(["movie_id", "updated_at", "update_id"])
    pdf["pu"] = pdf.groupby("movie_id")["update_id"].shift(1)
    for r in pdf.itertuples():
        want = None if pd.isna(r.pu) else int(r.pu)
        assert got[r.update_id][0] == want


def test_vote_velocity_rows(spark):
    df, rows = _feed(spark)
    out = fd.vote_velocity(df).collect()
    assert len(out) == len({r[0] for r in rows})


def test_runs_match_bruteforce(spark):
    df, rows = _feed(spark)
    gap = 6 * 3_600_000_000
    snaps = fd.distinct_snapshots(df).select("movie_id", "updated_at", "update_id")
    got = sorted((r["movie_id"], r["run_start"], r["run_end"], r["rows"]) for r in runs(snaps, "movie_id", "updated_at", "update_id", gap, bucket_micros=3_600_000_000).collect())
    want = []
    uniq = sorted({(r[1], r[5], r[0]) for r in rows})
    cur = None
    for film, t, _ in uniq:
        if cur and cur[0] == film and (t - cur[2]) <= dt.timedelta(hours=6):
            cur = (film, cur[1], t, cur[3] + 1)
        else:
            if cur:
                want.append(cur)
            cur = (film, t, t, 1)
    want.append(cur)
    norm = lambda x: (x[0], x[1].replace(tzinfo=None) if x[1].tzinfo is None else x[1].astimezone(UTC).replace(tzinfo=None),
                      x[2].replace(tzinfo=None) if x[2].tzinfo is None else x[2].astimezone(UTC).replace(tzinfo=None), x[3])
    assert sorted(map(norm, got)) == sorted(map(norm, want))


def test_upsert_is_idempotent(spark):
    df, _ = _feed(spark)
    current = spark.createDataFrame([("a", None, 1, 1), ("zz", None, 2, 2), ("zz", None, 3, 3)], "movie_id string, avg_rating decimal(3,1), total_votes long, median_rating long")
    once = fd.upsert_ratings(current, df)
    twice = fd.upsert_ratings(once, df)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(r["total_votes"] for r in once.where("movie_id = 'zz'").collect()) == [2, 3]
