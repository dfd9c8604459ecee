"""File readers and writers: CSV, gzip CSV, JSON lines and one-file exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, schema: str | None = None, infer: bool = False) -> DataFrame:
    """CSV with a header.  Without ``schema`` every column is a string unless
    ``infer`` asks Spark to infer types (an extra pass over the data)."""
    reader = spark.read.option("header", "true")
    if schema:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", str(bool(infer)).lower()).csv(path)


def read_csv_gzip(spark: SparkSession, path: str, schema: str | None = None, partitions: int | None = None) -> DataFrame:
    """Gzip CSV with a header.  A gzip file cannot be split, so the rows are
    spread over ``partitions`` tasks after the read."""
    df = read_csv(spark, path, schema)
    return df.repartition(partitions) if partitions else df


def write_single_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Replace ``path`` with a folder holding one CSV part file.

    ``repartition(1)`` adds a shuffle but keeps the stages before it parallel
    (``coalesce(1)`` would pull them into one task); use it for report-sized
    output only.
    """
    df.repartition(1).write.mode("overwrite").option("header", str(header).lower()).csv(path)


def write_single_json(df: DataFrame, path: str) -> None:
    """Replace ``path`` with a folder holding one JSON-lines part file."""
    df.repartition(1).write.mode("overwrite").json(path)


def write_text_document(df: DataFrame, path: str, column: str) -> None:
    """Replace ``path`` with a folder holding one text file of ``column``'s rows."""
    df.select(column).repartition(1).write.mode("overwrite").text(path)
