"""Stream jobs fed in several arrivals, with a restart in between, end with
the same rows as the batch definition over all rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import shutil

from starmart.plans import feed as fd
from starmart.sources.tables import RATING_UPDATES
from starmart.streaming import feed as sf

UTC = dt.timezone.utc


def _rows(seed: int, start_uid: int, n: int, arrive_after: dt.datetime | None = None):
    # made-up snapshots; some repeated; with arrive_after they arrive after
    # that moment, days after their event time (late rows in arrival order)
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    out = []
    for k in range(n):
        uid = start_uid + k
        film = rng.choice(["hot", "hot", "a", "b"])
        t = base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 4))
        arrive = t + dt.timedelta(seconds=30) if arrive_after is None else arrive_after + dt.timedelta(minutes=rng.randint(1, 600))
        row = (uid, film, None, rng.randint(0, 5000), rng.randint(1, 10), t, arrive)
        out.append(row)
        if rng.random() < 0.1:
            out.append(row)
    return out


def _drop_file(spark, rows, folder, name, scratch):
    tmp = os.path.join(scratch, name + "_tmp")
    spark.createDataFrame(rows, RATING_UPDATES).coalesce(1).write.parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(folder, name))


def _norm(rows):
    def fix(v):
        if isinstance(v, dt.datetime):
            return v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v
        return v
    return sorted(tuple(fix(v) for v in r) for r in rows)


def test_streams_equal_batch_after_restart(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "feed")
    os.makedirs(folder)
    first = _rows(1, 1, 150)
    later = max(r[6] for r in first)
    # late rows, plus re-delivered copies of first-file snapshots
    second = _rows(2, 1000, 60, arrive_after=later) + first[:5]
    _drop_file(spark, first, folder, "rating_updates_001.parquet", scratch_dir)
    batch_cases = {
        "latest_ratings": lambda df: fd.latest_snapshots(df).select("movie_id", *sf.SNAPSHOT_FIELDS),
        "daily_activity": fd.daily_rating_activity,
        "arrival_lateness": fd.late_arrivals,
        "film_bursts": fd.hot_film_sessions,
    }
    for name in batch_cases:
        stream = sf.feed_stream(spark, folder, "rating_updates_*.parquet", files_per_trigger=1)
        sf.run_stream_job(stream, name, os.path.join(scratch_dir, name, "table"), os.path.join(scratch_dir, name, "ck"))
    _drop_file(spark, second, folder, "rating_updates_002.parquet", scratch_dir)
    everything = spark.createDataFrame(first + second, RATING_UPDATES)
    for name, batch in batch_cases.items():
        # a new query over the same checkpoint resumes after the first file
        stream = sf.feed_stream(spark, folder, "rating_updates_*.parquet", files_per_trigger=1)
        got = sf.run_stream_job(stream, name, os.path.join(scratch_dir, name, "table"), os.path.join(scratch_dir, name, "ck"))
        want = batch(everything).select(*got.columns)
        assert _norm(got.collect()) == _norm(want.collect()), name


def test_merge_bursts_joins_across_late_point():
    import numpy as np

    h = 3_600_000_000
    s = np.array([0, 10 * h], dtype="int64")
    e = np.array([h, 11 * h], dtype="int64")
    c = np.array([2, 3], dtype="int64")
    # a late point at 5h links both bursts (gaps of 4h and 5h)
    s2, e2, c2 = sf.merge_bursts(np.append(s, 5 * h), np.append(e, 5 * h), np.append(c, 1), 6 * h)
    assert s2.tolist() == [0] and e2.tolist() == [11 * h] and c2.tolist() == [6]


def test_bursts_of_all_films_are_merged_in_one_plan(spark):
    import numpy as np

    # made-up bursts of three films: some overlap, touch exactly or lie one microsecond too far apart
    rng, gap = random.Random(4), 1000
    rows = [(film, start, start + rng.choice([0, 0, 700, 5000]), rng.randint(1, 3)) for film in "abc" for start in rng.sample(range(200_000), 90)]
    rows += [("d", 0, 10, 1), ("d", 1010, 1010, 1), ("d", 2011, 2011, 1), (None, 5, 5, 1), (None, 6, 6, 1)]
    table = spark.createDataFrame(rows, "movie_id string, s long, e long, snapshots long").selectExpr(
        "movie_id", "timestamp_micros(s) burst_start", "timestamp_micros(e) burst_end", "snapshots"
    )
    merged = sf.merged_bursts(table, gap)
    got = merged.selectExpr("movie_id", "unix_micros(burst_start)", "unix_micros(burst_end)", "snapshots").collect()
    want = []
    for film in ["a", "b", "c", "d", None]:
        columns = [np.array(c, dtype="int64") for c in zip(*[r[1:] for r in rows if r[0] == film])]
        want += [(film, *map(int, burst)) for burst in zip(*sf.merge_bursts(*columns, gap))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert "Pandas" not in merged._jdf.queryExecution().toString()
