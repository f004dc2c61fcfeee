"""Each operator against a plain version of what it computes, on small rows
with nulls, empty and long texts, repeated rows and repeated ids."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import decontamination, fingerprints, language_id, lm_scoring, packing, personal_data
from starmart.llm import sharding, simhash, url_filter, warc
from starmart.llm.storage import new_path

WORDS = "the of and stone river light over under green seven walk paper cloud window north".split()
DOCS = "doc_id long, text string, lang string, found string, row string"


def invented(seed: int, words: int) -> str:
    """Text made up for the tests."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rows = [(i, invented(i, 30 + i)) for i in range(40)]
    rows += [(40, None), (41, ""), (42, " \n "), (43, "One"), (44, invented(3, 33)), (44, invented(3, 33))]
    rows += [(None, invented(7, 20)), (None, None), (45, invented(99, 6000)), (46, "Über 'naïve' Ω"), (47, "x" * 5000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # the last columns bear names that operators use themselves
    return spark.createDataFrame([(i, t, "en", "a", "b") for i, t in texts], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_languages_are_told_apart(spark):
    samples = {"en": "the house is on the hill and the sea is near " * 5, "de": "das haus ist auf dem berg und die see ist nah " * 5}
    predict = language_id.language(spark, samples)
    rows = [("The sea and the hill",), ("Das Haus und die See",), (None,), ("",), ("12 !?",)]
    found = [r[0]["lang"] for r in spark.createDataFrame(rows, "text string").coalesce(1).select(predict("text")).collect()]
    assert found == ["en", "de", "und", "und", "und"]
    assert language_id.identify("text", []) == ("und", 0.0)


def test_phrases_are_longest_matches():
    sample, text = "abracadabra", "abrazcadabrbraca"
    count, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    assert language_id.phrase_count(language_id.suffix_automaton(sample), text) == count


def test_language_sample_is_bounded_and_may_be_empty(docs, nothing):
    samples = language_id.sample_texts(docs, pieces_per_language=5, piece_chars=50)
    assert set(samples) <= {"en"} and len(samples.get("en", "")) < 20 * 52


def test_language_sample_takes_all_parts_of_a_text(spark):
    text = " ".join("ab"[i % 2] * (1 + i) for i in range(40))
    samples = language_id.sample_texts(spark.createDataFrame([(text, "en")], "text string, lang string"), 1000, 7)
    assert samples["en"].replace(" ", "") == language_id.normalised(text).replace(" ", "")


def test_no_language_sample(nothing):
    assert language_id.sample_texts(nothing) == {}


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_benchmark_passages(spark, docs, texts, block_bytes):
    items = [("a", texts[5][1]), ("b", "One"), ("c", None), ("d", ""), ("e", " ".join(texts[9][1].split()[4:19])), (None, "naïve")]
    found = decontamination.benchmark_passages(
        docs, spark.createDataFrame(items, "item_id string, text string"), window=10, block_bytes=block_bytes
    ).select("row.doc_id", "row.found", "found.n_words", "found.spans", "found.items")
    expected = []
    for key, text in texts:
        words = [w.decode() for w in decontamination.plain_words(text)]
        hit, ids = set(), set()
        for item, passage in items:
            pattern = [w.decode() for w in decontamination.plain_words(passage)]
            size = min(10, len(pattern))
            for i in range(len(pattern) - size + 1 if size else 0):
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == pattern[i:i + size]:
                        hit.update(range(j, j + size))
                        ids.add(item)
        expected.append((key, "a", len(words), len(hit), sorted(ids - {None})))
    got = [(r[0], r[1], r[2], sum(s["last"] - s["first"] + 1 for s in r[3]), r[4]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_packing_loses_no_token(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=50)
    packed = packing.pack_texts(docs, path, end_id=1, limits=limits, prompt="found").toPandas()
    whole = Tokenizer.from_file(path)
    expected = Counter()
    for key, text in texts:
        ids = whole.encode("a", add_special_tokens=False).ids + whole.encode(text or "", add_special_tokens=False).ids + [1]
        expected.update((key, i, token) for i, token in enumerate(ids))
    got = Counter()
    for key, start, ids in zip(packed["doc_id"], packed["start"], packed["ids"]):
        got.update((None if key != key else int(key), start + i, int(t)) for i, t in enumerate(np.frombuffer(ids, "<u4")))
    assert got == expected
    sizes = packed.groupby("sequence_id").agg({"length": "sum", "loss_tokens": "sum", "start": "size"})
    assert sizes["length"].max() <= 64 and sizes["loss_tokens"].max() <= 50 and sizes["start"].max() <= 3
    assert packing.pack_texts(nothing, path, end_id=1).count() == 0


def test_word_tokenizer_gives_the_tokenizers_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, whole = packing.WordTokenizer(path, remembered_bytes=80_000, longest=8), Tokenizer.from_file(path)
    odd = ["", "  ", "it's IT'S !'s a", "\u0130stanbul I\u0131", "\u03a3\u0391\u03a3", "a\u0301b e\u0301", "x\x1c\x0b\x85z\u3000q", "ab''s", "y" * 300]
    letters = [f"a{chr(c)}b!{chr(c)}" for c in range(0x21, 0x530)]
    for text in [*odd, *letters, *map(str.upper, letters)]:
        assert words.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_words_of_many_texts_are_tokenised_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["", None, " \n ", "it's IT'S !'s a\nb", "\u0130stanbul I\u0131", "a\u0301b e\u0301", "x\x1c\x85z\u3000q", "y" * 300]
    letters = [f"a{chr(c)}b!{chr(c)} {chr(c)}" for c in range(0x530)]
    texts = [text or "" for text in odd] + letters + [text.upper() for text in letters] + [invented(i, 50) for i in range(300)]
    for room in (30_000_000, 20_000, 0):
        words, single, asked = packing.WordTokenizer(path, room), packing.WordTokenizer(path), []
        spell = words._letters
        words._letters = lambda word: asked.append(word) or spell(word)
        for _ in range(2):
            assert list(words.encode_all(pa.array(texts))) == [single.encode(text) for text in texts]
        # without room to remember words, each is still tokenised once for all texts
        assert max(Counter(asked).values()) <= (1 if room == 30_000_000 else 2)
    assert list(words.encode_all(pa.array([], pa.string()))) == []


def test_word_tokenizer_keeps_spellings_of_known_words_only():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing.WordTokenizer(path)
    first = words.encode("Thorvel,")
    assert "thorvel" in words and "Thorvel," not in words
    assert words.encode("Thorvel,") == first and "Thorvel," in words


def test_fingerprints_merge_and_estimate(spark, docs):
    a, b = invented(1, 900), invented(2, 500) + " " + invented(1, 900)
    parts = spark.createDataFrame(
        [("k", fingerprints.smallest_hashes(t)) for t in (a, b)] + [(None, []), ("z", None)], "key string, part array<bigint>"
    )
    merged = {r["key"]: r["part"] for r in fingerprints.merge_by(parts, "key", "part").collect()}
    shingles = {t: {tuple(w[i:i + 5]) for w in [t.split()] for i in range(len(w) - 4)} for t in (a, b)}
    both = {xxhash.xxh64_intdigest(" ".join(s)) for s in shingles[a] | shingles[b]}
    assert merged["k"] == sorted(h - 2**64 if h >= 2**63 else h for h in both)[:128]
    assert merged[None] == []
    x, y = (F.lit(fingerprints.smallest_hashes(t)) for t in (a, b))
    row = spark.range(1).select(
        fingerprints.resemblance(x, y), fingerprints.containment(x, y), fingerprints.distinct_shingles(y)
    ).first()
    true = len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
    assert abs(row[0] - true) < 0.15 and row[1] > 0.8 and abs(row[2] / len(shingles[b]) - 1) < 0.3


def test_shards_hold_every_record_once(spark, docs, nothing):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    shards = sharding.write_shards(docs, "doc_id", size, new_path(spark, "shards"), shards=4, bucket_bytes=2000)
    rows = shards.select("record.*", "shard", "slot").collect()
    assert Counter(tuple(r)[:5] for r in rows) == Counter(tuple(r) for r in docs.collect())
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    grown = spark.range(500).select(sharding.shard_of(F.col("id"), 4), sharding.shard_of(F.col("id"), 5)).collect()
    assert all(after in (before, 4) for before, after in grown) and 50 < sum(after == 4 for _, after in grown) < 150
    assert sharding.write_shards(nothing, "doc_id", size, new_path(spark, "shards"), shards=4).count() == 0


def test_copies_of_a_record_spread_over_buckets(spark):
    rows = [(1, "again")] * 3500 + [(i, f"text {i}") for i in range(50)] + [(None, None)] * 3
    records, path = spark.createDataFrame(rows, "doc_id long, text string"), new_path(spark, "shards")
    shards = sharding.write_shards(records, "doc_id", F.lit(20), path, shards=4, bucket_bytes=2000)
    found = shards.select("record.*", "shard", "slot").collect()
    assert Counter(tuple(r)[:2] for r in found) == Counter(rows)
    assert len({(r["shard"], r["slot"]) for r in found}) == len(rows)
    assert max(r["count"] for r in spark.read.parquet(path).groupBy("bucket").count().collect()) < 500


def test_url_rules_and_model(spark):
    rules = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("bad.org", "/x", "block"), url_filter.Rule("com", "/ads", "block")]
    urls = ["http://A.Bad.org/x1?q", "https://bad.org/y", "http://notbad.org/x", None, "no url", "http://org", "http://k.com/ads#1"]
    urls += [f"http://s{i}.org/page" for i in range(60)] + [f"http://t{i}.com/ads/{i}{i}{i}?a={i}&b=1" for i in range(60)]
    urls += ["http://new.net/page", "http://new.net/123/456/789?a=1&b=2&c=3"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
    assert found[0] == ("a.bad.org", "/x1", "bad.org/x", "block")
    assert found[1][2:] == ("org/", "allow") and found[2][2:] == ("org/", "allow")
    assert found[3][:3] == found[4][:3] == ("", "", None) and found[5][:3] == ("org", "", None)
    assert found[6][1:] == ("/ads", "com/ads", "block")
    assert len(found) == len(urls) and {v[3] for v in found.values()} == {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_suffix_statistics_count_all_urls(spark):
    urls = [(f"http://a.com/{i}", "a.com", False) for i in range(3000)] + [(f"http://x.rare.net/{i}", "x.rare.net", True) for i in range(20)]
    labelled = spark.createDataFrame([(url, host, "/", blocked) for url, host, blocked in urls * 2], "url string, host string, path string, blocked boolean")
    model = url_filter.UrlModel.fit(labelled, sample_rows=100, trees=1)
    assert {r["suffix"]: round(np.expm1(r["suffix_seen"])) for r in model.suffixes.collect()} == {"a.com": 3000, "rare.net": 20}
    one_class = url_filter.UrlModel.fit(labelled.where("blocked"), sample_rows=10).verdicts(labelled)
    assert {r["predicted"] for r in one_class.collect()} == {"block"}


def test_archive_round_trip(spark):
    long = "<p>repeated</p>" * 10
    rows = [(3, "u3", long), (1, "u1", long), (1, "u1", long), (2, "u\r\n2", "short"), (4, None, "short"), (5, "u", None), (None, "n", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = new_path(spark, "archives")
    warc.write_archive(pages, path, date="2025-01-01T00:00:00Z")
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    records = warc.read_archive(spark, path)
    got = Counter((r["page_id"], bytes(r["payload"]).decode(), r["record_type"], r["refers_to"]) for r in records.collect())
    assert got == Counter({
        (3, long, "revisit", 1): 1, (1, long, "response", None): 1, (1, long, "revisit", 1): 1, (None, long, "revisit", 1): 1,
        (2, "short", "response", None): 1, (4, "short", "response", None): 1, (5, "", "response", None): 1,
    })
    whole = {r["page_id"]: bytes(r["record"]) for r in warc.record_bytes(records.where("page_id = 2")).collect()}
    assert whole[2].startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and whole[2].endswith(b"\r\n\r\nshort\r\n\r\n")
    assert hashlib.sha256(b"short").hexdigest().encode() in whole[2]


def test_language_model_scores(docs, texts, nothing):
    scored = lm_scoring.score_texts(docs, F.col("doc_id") % 5 != 2, frequent=16).collect()
    split = lambda text: [*lm_scoring.spaced_words(text), b"\n"]
    counts = Counter(t for key, text in texts if key is not None and key % 5 != 2 for t in split(text))
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (str(key), len(split(t)), sum(counts[w] > 0 for w in split(t)), round(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in split(t)), 6))
        for key, t in texts
    )
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in scored) == expected
    assert all(r["score"] < 0 and r["bits_per_byte"] > 0 and r["train_tokens"] == total for r in scored)
    assert lm_scoring.score_texts(nothing, F.lit(True)).count() == 0


def test_order_of_words_counts(spark):
    """Texts made up for the test: the same words in a known and in another order."""
    ordered = "red fox runs over green hills " * 5
    mixed = "hills over red green runs fox " * 5
    rows = [(i, ordered) for i in range(400)] + [(1000, ordered), (1001, mixed)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    scored = {r["doc_id"]: r for r in lm_scoring.score_texts(texts, F.col("doc_id") < 1000).collect()}
    assert abs(scored[1000]["base_score"] - scored[1001]["base_score"]) < 1e-6
    assert scored[1000]["score"] > scored[1001]["score"] + 5


def test_model_gives_a_distribution_and_learns():
    """The probabilities of all one-byte endings of a token sum to at most one."""
    counts = np.zeros((2, 1 << lm_scoring.SLOT_BITS), dtype=np.float32)
    tokens = [b"river", b"rivers", b"light"]
    for _, bit, slots in lm_scoring.bits(*lm_scoring.spelled(tokens)[:2]):
        np.add.at(counts, (np.broadcast_to(bit, slots.shape).astype(int), slots), 50)
    mixer = lm_scoring.Mixer(counts)
    assert mixer.code([b"river"])[0] > mixer.code([b"vrrie"])[0] + 10
    singles = [bytes([b]) for b in range(33, 256)]
    assert np.exp2(mixer.code(singles)).sum() <= 1.0


def test_personal_data(spark, docs, nothing):
    """All names, numbers and addresses here are made up for the test."""
    text = "Mail a.b@x.example.org or c@d, call +1 (212) 555-0100; 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111."
    found = {text[s:e]: kind for kind, s, e in personal_data.seed_spans(text)}
    assert found == {
        "a.b@x.example.org": "email", "+1 (212) 555-0100": "phone", "10.0.0.255": "ip", "4111 1111 1111 1111": "card"
    }
    rows = [(f"words here phone: +1 212 555 01{i:02d} and more",) for i in range(40)] + [("his phone: 2125550199 rings",), ("phone: none",)]
    calls = spark.createDataFrame(rows, "text string")
    trusted = personal_data.trusted_patterns(calls)
    patterns = personal_data.by_pattern(trusted.collect())
    assert patterns.get("phone:") == ("phone",)
    spans = personal_data.all_spans("his phone: (2125550199), or 12345678", patterns)
    assert spans == [("phone", 12, 22, False)]
    assert personal_data.masked("a b@c.de f", [{"kind": "email", "start": 2, "end": 8}]) == "a <EMAIL> f"
    none = personal_data.trusted_patterns(nothing.select("text"))
    assert none.count() == 0 and personal_data.find_personal_data(calls, none).count() == len(rows)
    found = personal_data.find_personal_data(docs, trusted)
    assert found.count() == docs.count() and found.where(F.size("found") > 0).count() == 0


def test_introduced_numbers_may_have_spaces(spark):
    """All numbers here are made up for the test."""
    spaced = ["(212) 555-0100", "030 1234567", "030 (123) 4567", "10 20 30 40"]
    for number in spaced:
        text = f"his phone: {number}, or 2nd floor"
        spans = personal_data.all_spans(text, {"phone:": ("phone",)})
        assert [(kind, text[start:end]) for kind, start, end, _ in spans] == [("phone", number)]
    text = "phone: 030 1234567 10.0.0.1 and phone: 5550100 2nd floor"
    spans = personal_data.all_spans(text, {"phone:": ("phone",)})
    assert [text[start:end] for _, start, end, _ in spans] == ["10.0.0.1", "030 1234567", "5550100"]
    # a third of what follows the pattern has no known format
    rows = [(f"phone: +1 212 555 01{i:02d} rings",) for i in range(40)] + [(f"phone: (212) 555-02{i:02d} rings",) for i in range(20)]
    trusted = personal_data.trusted_patterns(spark.createDataFrame(rows, "text string"))
    assert personal_data.by_pattern(trusted.collect()).get("phone:") == ("phone",)


def test_rare_patterns_are_kept_beside_very_common_ones(spark):
    """All numbers here are made up for the test."""
    rows = [("phone: +1 212 555 0100 rings " * 16_000,)] * 4 + [(f"phone: +1 212 555 01{i:02d} rings",) for i in range(12)]
    rows += [(f"ask ruf: +49 30 12345{i:02d} now",) for i in range(12)]
    calls = spark.createDataFrame(rows, "text string")
    trusted = personal_data.trusted_patterns(calls)
    assert {("phone", "ruf:"), ("phone", "ask ruf:"), ("phone", "phone:")} <= {tuple(r) for r in trusted.collect()}
    assert sorted(personal_data.trusted_patterns(calls, block=2).collect()) == sorted(trusted.collect())
    texts = spark.createDataFrame([("ask ruf: 030 1234567, phone: 5550100 or +1 212 555 0100",), (None,)], "text string")
    whole, parts = (personal_data.find_personal_data(texts, trusted, block).collect() for block in (1000, 1))
    assert whole == parts and [len(r["found"]) for r in whole] == [3, 0]


def test_near_duplicates(spark, texts, nothing):
    base = invented(5, 400).split()
    rows = list(texts) + [(100 + i, " ".join([*base[:i * 9], "changed", *base[i * 9 + 1:]])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.near_duplicates(docs, shingle=3, distance=3).collect()
    prints = [(key, simhash.simhash(text, 3)) for key, text in rows]
    leader = {p: p for _, p in prints}

    def top(p):
        while leader[p] != p:
            p = leader[p]
        return p

    for p in leader:
        for q in leader:
            if bin((p ^ q) & (2**64 - 1)).count("1") <= 3:
                leader[top(p)] = top(q)
    lowest: dict = {}
    for key, p in prints:
        if key is not None:
            lowest[top(p)] = min(key, lowest.get(top(p), key))
    expected = Counter((key, p, lowest.get(top(p))) for key, p in prints)
    linked = {p for _, p in prints if lowest.get(top(p)) is not None}
    assert {k: n for k, n in Counter(map(tuple, found)).items() if k[1] in linked} == {k: n for k, n in expected.items() if k[1] in linked}
    assert len(found) == len(rows)
    assert simhash.near_duplicates(nothing).count() == 0
