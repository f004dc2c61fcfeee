"""Size and SHA-256 of every delivered file, to tell new and changed files
from those loaded before.

A digest has to see a file's bytes in order.  The text source splits files into
blocks, Spark sorts each file's lines back into one task, and that task feeds
them to the digest batch by batch, so no file has to fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARK = b"\xef\xbb\xbf"  # the byte order mark, which the text source leaves out


class _Digest:
    """SHA-256 of a file from its lines; the file's size tells whether it
    began with a byte order mark and ended with a line feed."""

    def __init__(self, url: str, size: int):
        self.url, self.size, self.missing = url, size, size + 1
        self.plain, self.marked = hashlib.sha256(), hashlib.sha256(_MARK)
        self.before = b""

    def add(self, lines: list[bytes]) -> None:
        text = self.before + b"\n".join(lines)
        self.before = b"\n"
        self.missing -= sum(map(len, lines)) + len(lines)
        self.plain.update(text)
        self.marked.update(text)

    def row(self) -> tuple[str, int, str]:
        digest = self.marked if self.missing >= len(_MARK) else self.plain
        if self.missing % len(_MARK):
            digest.update(b"\n")
        return self.url, self.size, digest.hexdigest()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = None
    for batch in batches:
        done = []
        for url, rows in batch.groupby("url", sort=False):
            if current is None or current.url != url:
                if current is not None:
                    done.append(current.row())
                current = _Digest(url, int(rows["size"].iloc[0]))
            current.add(rows["line"].tolist())
        yield pd.DataFrame(done, columns=["url", "bytes", "sha256"])
    if current is not None:
        yield pd.DataFrame([current.row()], columns=["url", "bytes", "sha256"])


def file_digests(spark: SparkSession, folder: str, pattern: str = "*.csv", name_parts: int = 2) -> DataFrame:
    """(url, file_name, bytes, sha256) of every file below ``folder`` that
    matches ``pattern``, empty ones included.  ``file_name`` is the end of the
    path, as :func:`starmart.sources.stage.file_lines` gives it."""
    reader = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    text = reader.option("lineSep", "\n").text(folder)
    # Spark's list of the files to read; a scan leaves empty ones out
    files = spark.createDataFrame([(url,) for url in text.inputFiles()], "listed string")
    lines = text.select(
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").cast("binary").alias("line"),
    )
    in_order = lines.repartition("url").sortWithinPartitions("url", "block", "row")
    digests = in_order.mapInPandas(_digests, "url string, bytes long, sha256 string")
    # the list and the scan may write a scheme with one slash or with three
    plain = lambda url: F.regexp_replace(url, "^([^:/]+:)/+", "$1")
    url = F.coalesce("url", "listed")
    return files.join(digests, plain("listed") == plain("url"), "left").select(
        url.alias("url"),
        F.substring_index(url, "/", -name_parts).alias("file_name"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("sha256"),
    )
