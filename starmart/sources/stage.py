"""Delivered files on disk as numbered text lines.

The loaders work on (file_name, line_no, line) rows.  This reader produces
them from a folder of delivered CSV files without reading a file in one
task: the text source splits large files into blocks, and a line belongs to
the block it starts in.  Inside a block, rows keep their file order, so a
line's number is the number of lines in earlier blocks of its file plus its
position in the block.  Per-block counts and first row ids are aggregated
into a table of one row per block, and offsets come from a running sum over
that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..runtime import checkpointed


def file_lines(
    spark: SparkSession, folder: str, pattern: str = "*.csv", name_parts: int = 2, urls: list[str] | None = None
) -> DataFrame:
    """(file_name, line_no, line) for every line of the files matching
    ``pattern`` under ``folder`` (searched recursively).  ``file_name`` is
    the last ``name_parts`` components of the file path, e.g.
    ``delivery_007/movie.csv``; ``line_no`` starts at 1 in every file.  Lines
    end with a line feed; a carriage return is part of its line.  With
    ``urls``, only these files are read."""
    raw = (
        spark.read.option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(folder)
        .where(F.lit(True) if urls is None else F.col("_metadata.file_path").isin(urls))
        .select(
            F.substring_index(F.col("_metadata.file_path"), "/", -name_parts).alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
    )
    # row ids are fixed once materialised, so both uses below agree
    raw = checkpointed(raw)
    blocks = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1)).cast("long").alias("line_no"),
        "line",
    )
