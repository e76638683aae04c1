"""Reading the raw sources.

Each source is one Parquet dataset (a file or a folder of files) named after
the table inside a source location.  Reads are lazy: Catalyst prunes columns
and pushes filters down into the Parquet scan of whatever the caller uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Logical source name -> stored table name.
SOURCE_TABLES = {
    "lineitem": "src_lineitem",
    "orders": "src_orders",
    "supplier": "src_supplier",
    "nation": "src_nation",
    "region": "src_region",
}


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location``; ``.parquet`` is optional."""
    base = location.rstrip("/")
    return f"{base}/{name}" if name.endswith(".parquet") else f"{base}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one named table.

    ``location`` is either a folder of Parquet datasets, or a catalog
    database written as ``catalog:<db>`` to read a registered table.
    """
    if location.startswith("catalog:"):
        db = location.split(":", 1)[1]
        return spark.table(f"{db}.{name}" if db else name)
    return spark.read.parquet(table_path(location, name))


def read_sources(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The five raw sources keyed by logical name (lineitem, orders, ...)."""
    return {k: read_table(spark, location, v) for k, v in SOURCE_TABLES.items()}
