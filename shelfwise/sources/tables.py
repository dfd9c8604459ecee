"""Loading the store's tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder under a root path, or a table of
a database.  The
readers return plain DataFrames so that column pruning and filters reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import jdbc

STORE_TABLES = (
    "order_item", "product", "visit", "server_hit", "user_agent", "platform_type",
    "offer_history", "clv_history", "rating_lines", "purchase_count_lines", "range_requests",
    "optimal_k_history", "orders",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the store by name from ``root``, a folder or the JDBC address of a database."""
    if root.startswith("jdbc:"):
        return jdbc.read_store_table(spark, root, name)
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The rows of one table as a stream of its files, with a fixed schema."""
    path = table_path(root, name)
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    reader = spark.readStream.schema(schema)
    if located.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(located).isFile():
        # a table stored as one file: stream its folder, filtered to that file
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has written to ``path``; no rows if it never wrote any."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    if located.getFileSystem(spark._jsc.hadoopConfiguration()).exists(located):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
