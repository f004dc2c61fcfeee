"""A corpus pipeline: from raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before it kept,
and the folder of the source tables.  Its result is written to the shared
folder and read back, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import benchmark_passages
from starmart.llm.language_id import UNDETERMINED, language, sample_texts
from starmart.llm.packing import pack_texts
from starmart.llm.personal_data import find_personal_data, mask_spans, trusted_patterns
from starmart.llm.queries import table, tokenizer_path
from starmart.llm.simhash import near_duplicates
from starmart.llm.storage import stored


def _columns(df: DataFrame, **changed) -> list:
    return [changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in df.columns]


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text has a language, and state it in ``lang``."""
    predict = language(spark, sample_texts(docs.select("text", "lang")))
    found = docs.select(F.struct(*_columns(docs)).alias("doc"), predict("text")["lang"].alias("found"))
    kept = found.where(F.col("found") != UNDETERMINED)
    return kept.select(*[F.col("found").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the
    smallest doc_id, or any if none has a doc_id.  Groups depend on the texts
    alone, so documents may share a doc_id or lack one."""
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*_columns(docs)).alias("doc")), "keyed")
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "doc.text"), shingle=3, distance=3)
    members = groups.select(F.col("doc_id").alias("key"), "component_id").join(keyed.select("key", "doc.doc_id"), "key")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = members.groupBy("component_id").agg(F.min_by("key", rank).alias("key"))
    return keyed.join(first, "key", "left_semi").select("doc.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage of ten words with the benchmark."""
    found = benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return found.where(F.size("found.spans") == 0).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    found = find_personal_data(docs, trusted_patterns(texts))
    masked = found.select("row", mask_spans("row.text", "found").alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return masked.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_texts(docs, tokenizer_path(), end_id=1)


STAGES = [
    ("identify_language", identify_language),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_benchmark_passages", remove_benchmark_passages),
    ("mask_personal_data", mask_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
