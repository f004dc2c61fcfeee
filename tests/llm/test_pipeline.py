"""The corpus pipeline on documents made up for the test."""

from __future__ import annotations

import corpus_pipeline
from starmart.llm.storage import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_with_shared_or_missing_ids_stay(spark, tmp_path):
    texts = [" ".join(f"{word}{i * k}" for k in range(1, 30)) for i, word in enumerate(["tree", "boat", "hill", "lamp", "door"], 1)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[4]), (9, texts[4]), (8, texts[4])]
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in rows], COLUMNS)
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, str(tmp_path))
    expected = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])]
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(map(str, spark.createDataFrame(expected, "doc_id long, text string").collect()))


def test_stages_keep_clean_documents(spark, tmp_path):
    clean = "the quiet river runs under a wooden bridge and children count the boats that pass number {}"
    leaked = "which of these planets has the largest number of moons in our solar system today"
    texts = [f"{clean.format(i)} {' '.join(str(i * k) + 'th tree' for k in range(3, 9))}" for i in range(8)]
    texts += [texts[0], "", None, "123 456", f"see: {leaked.upper()} ok", "write to someone@mail.example.com about the boats"]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r["doc_id"] for r in docs.collect()})
    first = set(range(8))
    assert kept == [first | {8, 12, 13}, first | {12, 13}, first | {13}, first | {13}]
    last = {r["doc_id"]: r for r in docs.collect()}
    assert last[13]["text"] == "write to <EMAIL> about the boats" and last[13]["n_chars"] == len(last[13]["text"])
    assert last[0]["text"] == texts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == kept[-1]
    empty = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
