"""Stored layers: named Parquet tables registered in the Spark catalog.

A :class:`Mart` is one database plus one root folder on shared storage.
Every table lives in ``<root>/<name>`` and is registered as an external
catalog table ``<database>.<name>``, so readers use ``spark.table`` and
Catalyst prunes partitions and columns.  All writes are whole-table
overwrites (the stored result equals a full recomputation), dynamic
partition overwrites, or appends; there is no hidden state elsewhere.

Rewriting a table from its own contents goes through ``checkpoint()``,
which writes the new contents to the reliable checkpoint folder first and
cuts the lineage back to the table being replaced.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Files that mark a replacement as written in full, and as put in place.
COMPLETE, DONE = "_complete", "_done"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage checkpoints all go below
    it, so they survive the loss of any executor.  The setting must come
    from the cluster (or the test session); nothing falls back to a
    machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before building the mart")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def mart_for(spark: SparkSession, source_location: str, purpose: str = "mart") -> "Mart":
    """The mart that belongs to one source location.

    Its database and folder names are derived from the location, so rerunning
    a job over the same sources refreshes the same tables.
    """
    tag = hashlib.sha1(source_location.rstrip("/").encode()).hexdigest()[:10]
    name = re.sub(r"[^a-z0-9_]", "_", purpose.lower())
    return Mart(spark, f"{shared_root(spark)}/supplier_mart/{name}_{tag}",
                f"{name}_{tag}")


class Mart:
    """One database of stored tables rooted in a shared folder."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def write(self, df: DataFrame, name: str, comment: str | None = None,
              partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` - contents and definition - with ``df``.

        An overwrite clears the table comment, so the comment is set again
        after every write.  A replacement of partitions that a stopped job left
        is void, as the whole table is new.
        """
        for path in self._unfinished(name):
            self._files(path).createNewFile(self._path(f"{path}/{DONE}"))
        writer = df.write.mode("overwrite").format("parquet").option(
            "path", self.location(name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(name))
        if comment is not None:
            self.comment(name, comment)
        return self.read(name)

    def rewrite(self, df: DataFrame, name: str, comment: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table with contents computed from the table itself.

        The new contents are checkpointed to the shared checkpoint folder
        first; the overwrite then reads only the checkpoint.
        """
        shared_root(self.spark)
        return self.write(df.checkpoint(eager=True), name, comment, partition_by)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """``df`` written once to a folder of its own, which is removed afterwards.

        For rows that replace parts of the table they are computed from.
        """
        path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.parquet(path)
        try:
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            self._files(path).delete(self._path(path), True)

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def replace_partitions(self, df: DataFrame, name: str, spread: list[str],
                           laid_out: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Replace the partitions of ``name`` that ``df`` has rows for, safe to stop.

        ``df`` may be computed from the table itself.  Spark removes a partition
        before it moves the new one in place, so a job stopped in between leaves
        rows nowhere but here: the replacement is kept on shared storage until the
        table has it, and ``finish_replacements`` puts it in place after a stop.
        Rows are balanced over tasks by ``spread``, or divided as ``laid_out`` does.
        """
        path = f"{self.root}/_replacing/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self._files(path).createNewFile(self._path(f"{path}/{COMPLETE}"))
        self._put_in_place(path, name, spread, laid_out)
        self._files(path).delete(self._path(path), True)

    def _put_in_place(self, path: str, name: str, spread: list[str],
                      laid_out: Callable[[DataFrame], DataFrame] | None = None) -> None:
        columns = self.spark.table(self.qualified(name)).schema
        rows = self.spark.read.schema(columns).parquet(path)
        self.overwrite_partitions(
            laid_out(rows) if laid_out else rows.hint("rebalance", *spread), name)

    def finish_replacements(self, name: str, spread: list[str]) -> None:
        """Put the replacement of a stopped job in place, before anything reads the table.

        Its folder stays behind, marked as done.
        """
        for path in self._unfinished(name):
            self._put_in_place(path, name, spread)
            self._files(path).createNewFile(self._path(f"{path}/{DONE}"))

    def _unfinished(self, name: str) -> list[str]:
        folder = f"{self.root}/_replacing/{name}"
        files = self._files(folder)
        if not files.exists(self._path(folder)):
            return []
        found = [f.getPath().toString() for f in files.listStatus(self._path(folder))]
        return [path for path in found if files.exists(self._path(f"{path}/{COMPLETE}"))
                and not files.exists(self._path(f"{path}/{DONE}"))]

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows to an existing table (by column name)."""
        target = self.spark.table(self.qualified(name))
        df.select(*target.columns).write.mode("append").insertInto(self.qualified(name))

    def overwrite_partitions(self, df: DataFrame, name: str) -> None:
        """Replace only the partitions of ``name`` that ``df`` has rows for."""
        target = self.spark.table(self.qualified(name))
        # The setting must reach the session that runs the write, which
        # for a micro-batch of a stream is the stream's own session.
        session = df.sparkSession
        key = "spark.sql.sources.partitionOverwriteMode"
        before = session.conf.get(key)
        session.conf.set(key, "dynamic")
        try:
            df.select(*target.columns).write.mode("overwrite").insertInto(self.qualified(name))
        finally:
            session.conf.set(key, before)

    def read(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self.spark.table(self.qualified(name))

    def stored_bytes(self, name: str) -> int:
        """Size of the data files of table ``name``."""
        path = self.location(name)
        return self._files(path).getContentSummary(self._path(path)).getLength()

    def comment(self, name: str, text: str) -> None:
        escaped = text.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"COMMENT ON TABLE {self.qualified(name)} IS '{escaped}'")

    def set_property(self, name: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES "
                       f"('{key}' = '{value}')")

    def get_property(self, name: str, key: str) -> str | None:
        for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect():
            if r["key"] == key:
                return r["value"]
        return None

    def table_comment(self, name: str) -> str | None:
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for r in rows:
            if r["col_name"] == "Comment":
                return r["data_type"]
        return None

    def stream_checkpoint(self, name: str) -> str:
        """Folder for the progress and state checkpoint of stream ``name``."""
        return f"{self.root}/_streams/{name}"
