"""Loading only new and changed files, here with made-up deliveries."""

from __future__ import annotations

import hashlib
import os

import pytest

from starmart.plans import incremental
from starmart.sources.digests import file_digests
from starmart.sources.store import TableStore


def _put(folder, name, content: bytes):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content)


def _ledger(rows):
    return {r["file_name"]: (r["bytes"], r["sha256"], r["accepted"]) for r in rows.collect()}


def _entry(content: bytes, accepted: int):
    return len(content), hashlib.sha256(content).hexdigest(), accepted


def test_digests_of_odd_files(spark, scratch_dir):
    # made-up contents: no end of line, marks, blank lines, bytes that are no text
    contents = [b"", b"\n", b"a", b"a\n", b"a\r\nb", b"\n\na\n\n", b"\xef\xbb\xbfa,b\nc", b"\xef\xbb\xbfa\n", b"\xff\xfe\x00\nx", b"k,v\n" * 30_000]
    for i, content in enumerate(contents):
        _put(scratch_dir, f"d 1/f{i}.csv", content)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = {r["url"].rsplit("/", 1)[1]: (r["bytes"], r["sha256"]) for r in file_digests(spark, scratch_dir).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert found == {f"f{i}.csv": _entry(content, 0)[:2] for i, content in enumerate(contents)}


def test_only_new_and_changed_files_are_read(spark, scratch_dir, monkeypatch):
    folder, store = f"{scratch_dir}/in", TableStore(spark, f"{scratch_dir}/out", "ledger_test")
    one, two, other = b"header\nm1,Drama\nm1", b"header\nm2,War\nm3,War", b"header\nm1,7.25,10,7"
    _put(folder, "d1/genre.csv", one)
    _put(folder, "d1/notes.csv", b"header\nignored")
    _put(folder, "d1/ratings.csv", other)
    assert _ledger(incremental.load_new_files(store, folder)) == {"d1/genre.csv": _entry(one, 1), "d1/ratings.csv": _entry(other, 1)}
    assert [tuple(r)[:3] for r in incremental.quarantine(store).collect()] == [("d1/genre.csv", 3, "fields:1")]

    read = []
    lines = incremental.file_lines
    monkeypatch.setattr(incremental, "file_lines", lambda *args, urls: read.extend(urls) or lines(*args, urls=urls))
    incremental.load_new_files(store, folder)
    assert read == []

    changed = b"header\nm1,Crime"
    _put(folder, "d1/genre.csv", changed)
    _put(folder, "d2/genre.csv", two)
    # a load that stops before its ledger is written leaves no trace
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "swap", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            incremental.load_new_files(store, folder)
    genres = lambda: sorted(tuple(r) for r in incremental.staging_tables(store)["film_genres"].collect())
    assert genres() == [("m1", "Drama")]
    read.clear()
    want = {"d1/genre.csv": _entry(changed, 1), "d2/genre.csv": _entry(two, 2), "d1/ratings.csv": _entry(other, 1)}
    assert _ledger(incremental.load_new_files(store, folder)) == want
    assert sorted(url.rsplit("/", 2)[1] for url in read) == ["d1", "d2"]
    assert genres() == [("m1", "Crime"), ("m2", "War"), ("m3", "War")]
    assert incremental.quarantine(store).count() == 0
