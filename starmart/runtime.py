"""Session-level helpers: where shared intermediate and output data lives.

On a cluster the shared folder is whatever ``spark.checkpoint.dir`` names.
It is read from the session; only when it is unset (local runs and tests) is
a folder under the warehouse directory used instead.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Returns ``spark.checkpoint.dir`` when the session names one; otherwise
    falls back to ``<warehouse>/_starmart`` and registers it as the
    checkpoint directory so that ``DataFrame.checkpoint`` works.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_starmart"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd_checkpoints")
    return root.rstrip("/")


def input_tag(path: str) -> str:
    """A short stable tag for an input location, used to keep outputs of
    different inputs apart under one shared root."""
    base = path.rstrip("/").rsplit("/", 1)[-1]
    safe = "".join(ch if ch.isalnum() else "_" for ch in base)
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:8]
    return f"{safe}_{digest}"


def checkpointed(df, eager: bool = True):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed data.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=eager)
