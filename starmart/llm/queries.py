"""The operators applied to whole tables of documents and pages.

Each function takes the session and the folder of the tables and returns one
row per document, page or piece, with the columns that reports and audits
compare: counts, digests and decisions rather than texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import benchmark_passages
from .infilling import PLAIN, infill_texts, original_text
from .language_id import language, sample_texts
from .lm_scoring import score_texts
from .odd_sketches import near_copies
from .packing import pack_texts
from .personal_data import KINDS, find_personal_data, trusted_patterns
from .sharding import shard_of, write_shards
from .simhash import near_duplicates
from .storage import new_path
from .url_filter import ALLOW, BLOCK, Rule, judge_urls
from .warc import read_archive, write_archive
from .whitening import whiten

URL_RULES = (
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold of a row by the CRC-32 of its key as text; null counts as empty."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    predict = language(spark, sample_texts(docs.where(~held_out).select("text", "lang")))
    found = docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ten words that the
    benchmark has too, and which items they belong to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)
    return found.select(
        "row.doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    pieces = pack_texts(table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_path(), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shuffled shards that their doc_id decides, with
    the shard each would have if there were one more."""
    shards = 40
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    size = lambda text: F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16
    written = write_shards(docs, "doc_id", size("text"), new_path(spark, "shards"), shards)
    text = F.coalesce(F.col("record.text"), F.lit(""))
    return written.select(
        "record.doc_id",
        size("record.text").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("record.doc_id"), shards + 1).alias("grown_shard"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that says so."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to a content-addressed archive and read back."""
    path = new_path(spark, "archives")
    write_archive(table(spark, data_dir, "pages"), path, date="2025-01-01T00:00:00Z")
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model and token-frequency scores of every document, learned
    from six of seven folds."""
    held_out = fold("doc_id", 7) == 2
    scores = score_texts(table(spark, data_dir, "documents"), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = find_personal_data(docs, trusted_patterns(docs.select("text")))
    seeds = F.filter("found", lambda span: span["seed"])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ","
    )
    count = lambda kind: F.size(F.filter("found", lambda span: span["seed"] & (span["kind"] == kind))).cast("long")
    return found.select(
        "row.doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(seeds), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprints over three
    words that differ in at most three bits."""
    groups = near_duplicates(table(spark, data_dir, "documents"), shingle=3, distance=3)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and the text that
    is rebuilt from the result."""
    found = infill_texts(table(spark, data_dir, "documents").select("doc_id", "text"), seed=1)
    cut = lambda value: F.when(F.col("infill.form") != PLAIN, value)
    return found.select(
        "row.doc_id",
        "infill.n",
        "infill.form",
        cut(F.col("infill.first")).alias("prefix_chars"),
        cut(F.col("infill.second") - F.col("infill.first")).alias("middle_chars"),
        F.sha2("infill.output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("infill.form"), F.col("infill.output")), 256).alias("restored_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in the four directions in which all of them vary most,
    uncorrelated and with variance one."""
    found = whiten(table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding", components=4, scale=256)
    return found.select(
        "row.vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, of which the one with the
    smallest doc_id is kept."""
    copies = near_copies(table(spark, data_dir, "documents").select("doc_id", "text"), percent=85)
    return copies.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
