"""Loading a delivery folder that keeps growing.

A ledger names every loaded file with its size, its SHA-256 and the load that
brought it in.  Each load reads only files that the ledger does not hold as they
are now, writes their records beside those of earlier loads, and replaces the
ledger last.  A table's rows are those whose file and load the ledger names, so
rows of a changed file's earlier load, or of a load that was stopped, do not
count, and nothing that was loaded before is written again.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import checkpointed
from ..sources.digests import file_digests
from ..sources.stage import file_lines
from ..sources.store import TableStore
from .loads import FILES, delivery_records, parse_kind, staging_columns

LEDGER = "file_name string, bytes long, sha256 string, accepted long, load string"


def ledger(store: TableStore) -> DataFrame:
    """The files loaded so far."""
    return store.read("ledger") if store.is_published("ledger") else store.spark.createDataFrame([], LEDGER)


def _records(store: TableStore, kind: str) -> DataFrame:
    """Accepted and rejected records of one kind of file, as last loaded."""
    written = store.spark.read.parquet(store.path(FILES[kind].table))
    return written.join(ledger(store).select("file_name", "load"), ["file_name", "load"], "left_semi")


def staging_tables(store: TableStore) -> dict[str, DataFrame]:
    """The six typed staging tables, after at least one load."""
    return {spec.table: _records(store, kind).where("ok").select(*staging_columns(kind)) for kind, spec in FILES.items()}


def quarantine(store: TableStore) -> DataFrame:
    """Rejected records (file_name, line_no, reason, record), after at least
    one load."""
    rejected = [_records(store, kind).where("NOT ok").select("file_name", "line_no", "reason", "record") for kind in FILES]
    return reduce(DataFrame.unionByName, rejected)


def load_new_files(store: TableStore, folder: str) -> DataFrame:
    """Load the new and changed CSV files below ``folder`` into ``store`` and
    return its ledger.  Files of no known kind are ignored; files that are gone
    keep their rows."""
    known = ledger(store)
    covered = reduce(lambda a, b: a | b, [F.col("file_name").endswith(f"/{name}") for name in FILES])
    found = file_digests(store.spark, folder).where(covered)
    new = checkpointed(found.join(known, ["file_name", "bytes", "sha256"], "left_anti"))
    # one url per file, as the file source lists them on the driver as well
    urls = [row["url"] for row in new.select("url").collect()]
    if not urls:
        return known
    load = f"load_{uuid4().hex}"
    records = checkpointed(delivery_records(file_lines(store.spark, folder, urls=urls)))
    counts = []
    for kind, spec in FILES.items():
        path = f"{store.path(spec.table)}/load={load}"
        parsed = parse_kind(records, kind, already_records=True)
        parsed.withColumn("record", F.when(~F.col("ok"), F.col("record"))).write.parquet(path)
        counts.append(store.spark.read.parquet(path).groupBy("file_name").agg(F.count_if("ok").alias("accepted")))
    entries = new.join(reduce(DataFrame.unionByName, counts), "file_name", "left").select(
        "file_name", "bytes", "sha256", F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"), F.lit(load).alias("load")
    )
    kept = known.join(new.select("file_name"), "file_name", "left_anti").select(entries.columns)
    return store.swap("ledger", kept.unionByName(entries))
