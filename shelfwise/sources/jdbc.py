"""Database access over JDBC.  Connection details are always parameters.

Reads are split into ``num_partitions`` range queries on a numeric
``partition_column`` when bounds are given, so a large table is scanned by
many tasks instead of one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OPTION_PREFIX = "spark.shelfwise.jdbc."


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Scan a database table."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions or 1)))
    return reader.load()


def read_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Scan the rows of a query evaluated by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_store_table(spark: SparkSession, url: str, name: str) -> DataFrame:
    """A store table with the reader options that the session has for it.

    ``spark.shelfwise.jdbc.driver`` sets the option ``driver`` for all tables, and
    ``spark.shelfwise.jdbc.order_item.partitionColumn`` one for a single table;
    with ``query`` the database evaluates that instead of handing over the table.
    """
    options = {}
    for key, value in sorted(spark.sparkContext.getConf().getAll(), key=lambda kv: kv[0].count(".")):
        *table, option = key.removeprefix(OPTION_PREFIX).split(".")
        if key.startswith(OPTION_PREFIX) and table in ([], [name]):
            options[option] = value
    if "query" in options:
        return read_query(spark, url, options.pop("query"), options)
    return read_table(spark, url, name, options)


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 column_types: str | None = None) -> None:
    """Append rows to a database table (created on first use)."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
