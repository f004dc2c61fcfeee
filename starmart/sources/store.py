"""Writing, registering, swapping and dropping mart tables.

Tables are Parquet folders under one root, registered in a Spark database as
external tables so that SQL users can query them by name.  Overwriting a
folder replaces the outputs of an earlier or interrupted run, so a rerun
gives the same tables.  A refreshed table is written to the slot that is not
currently published and then published (blue/green), so readers never see a
half-written table and the refresh can read the current version while writing
the next.

Which slot is published is recorded beside the tables: the newest of the empty
files in ``_published/<table>``, named ``<number>.<slot>``, says so.  Every
session therefore sees the same version, whatever its catalog holds, and of two
refreshes at the same time the later one fails instead of replacing the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class TableStore:
    """A database of Parquet tables rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    # -- namespace ---------------------------------------------------------
    def ensure_database(self) -> None:
        """Create the target database when it is missing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(self.database)}")

    def qualified(self, name: str) -> str:
        return f"{_q(self.database)}.{_q(name)}"

    def path(self, name: str, slot: str | None = None) -> str:
        return f"{self.root}/{name}" + (f"__slot_{slot}" if slot else "")

    def _register(self, name: str, location: str) -> None:
        self.ensure_database()
        exists = self.spark.catalog.tableExists(f"{self.database}.{name}")
        if exists:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        else:
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION '{location}'")

    def create_empty(self, name: str, schema) -> DataFrame:
        """Create (or reset) ``name`` as an empty table with ``schema``."""
        return self.write(name, self.spark.createDataFrame([], schema))

    # -- writes ------------------------------------------------------------
    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name``, replacing an earlier version, and
        return the table read back."""
        location = self.path(name)
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(location)
        if self.location(name) != location:
            self._publish(name, "")
        self._register(name, location)
        return self.read(name, location)

    def create_table_as(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a new table ``name``; an existing table or
        folder of that name is an error (reruns use :meth:`write`)."""
        if self.spark.catalog.tableExists(f"{self.database}.{name}"):
            raise ValueError(f"table {self.database}.{name} already exists")
        location = self.path(name)
        df.write.mode("errorifexists").format("parquet").save(location)
        self._register(name, location)
        return self.read(name, location)

    def drop(self, names: list[str]) -> None:
        """Remove tables from the catalog; their files stay where they are."""
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def read(self, name: str, location: str | None = None) -> DataFrame:
        return self.spark.read.parquet(location or self.location(name))

    def _publications(self, name: str) -> tuple:
        """The file system, the folder of ``name``'s publications and the
        newest one as (number, slot); (0, "") if there is none."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_published/{name}")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = [status.getPath().getName().split(".") for status in files.listStatus(path)] if files.exists(path) else []
        return files, path, max(((int(number), slot) for number, slot in found), default=(0, ""))

    def _publish(self, name: str, slot: str) -> None:
        files, folder, (number, _) = self._publications(name)
        entry = self.spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number + 1:08d}.{slot}")
        files.create(entry, False).close()

    def is_published(self, name: str) -> bool:
        """Whether :meth:`swap` ever published a version of ``name``."""
        return self._publications(name)[2][0] > 0

    def location(self, name: str) -> str:
        """Published location of ``name``."""
        return self.path(name, self._publications(name)[2][1])

    def swap(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the unpublished slot of ``name``, then publish it.

        ``df`` may read the currently published version of ``name``.
        """
        slot = "b" if self._publications(name)[2][1] == "a" else "a"
        location = self.path(name, slot)
        df.write.mode("overwrite").format("parquet").save(location)
        self._publish(name, slot)
        self._register(name, location)
        return self.read(name, location)

    # -- staging lifecycle -------------------------------------------------
    def stage(self, name: str, df: DataFrame) -> None:
        """Expose an input as a staging view of this mart."""
        df.createOrReplaceTempView(self.staging_view(name))

    def staging_view(self, name: str) -> str:
        return f"{self.database}__staging__{name}"

    def drop_staging(self, names: list[str]) -> None:
        """Drop staging views; the inputs themselves are never touched."""
        for name in names:
            self.spark.catalog.dropTempView(self.staging_view(name))
