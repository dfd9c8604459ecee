"""Session settings and small execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest row count of a side that a join may broadcast after counting it.
BROADCAST_ROW_LIMIT = 2_000_000
# Largest estimated size in bytes of a broadcast side (rows times estimated row width).
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins from measured sizes, coalesces small
    shuffle partitions and splits skewed ones; timestamps are read in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh temporary folder, as a local
    folder is not visible to other machines.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for an intermediate table."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage.

    Iterative jobs call this once per round so that plans stay shallow and a
    lost executor costs one round, not the whole history.
    """
    checkpoint_root(df.sparkSession)
    # Writing the checkpoint files is a second job over the same plan; caching
    # first lets it read the rows the counting job produced instead of
    # computing them again.
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def estimated_row_bytes(schema: T.DataType) -> int:
    """A generous estimate of the in-memory width of one row of ``schema``.

    Strings count 48 bytes and arrays and maps eight elements, so that text
    ids and the short per-group arrays of the jobs are not underestimated.
    """
    if isinstance(schema, T.StructType):
        return 8 + sum(estimated_row_bytes(f.dataType) for f in schema.fields)
    if isinstance(schema, T.ArrayType):
        return 16 + 8 * estimated_row_bytes(schema.elementType)
    if isinstance(schema, T.MapType):
        return 16 + 8 * (estimated_row_bytes(schema.keyType) + estimated_row_bytes(schema.valueType))
    if isinstance(schema, (T.StringType, T.BinaryType, T.VariantType)):
        return 48
    if isinstance(schema, T.DecimalType):
        return 16
    return 8


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and their size in bytes, with arrays at their real lengths."""
    arrays = [f for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
    flat = T.StructType([f for f in df.schema.fields if f not in arrays])
    lengths = [F.coalesce(F.sum(F.size(F.col(f"`{f.name}`"))), F.lit(0)) for f in arrays]
    rows, *elements = df.agg(F.count(F.lit(1)), *lengths).first()
    size = rows * (estimated_row_bytes(flat) + 16 * len(arrays))
    return rows, size + sum(n * estimated_row_bytes(f.dataType.elementType) for n, f in zip(elements, arrays))


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT, rows: int | None = None,
               max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting it only when it is proven small.

    The small side is counted first, with the lengths of its arrays; callers
    that already know its row count, and have no arrays in it, pass ``rows``.
    It is broadcast when both its row count and its size are within the limits.
    Otherwise the join is left to the planner, which shuffles both sides and
    splits skewed partitions under AQE.
    """
    size = (rows or 0) * estimated_row_bytes(small.schema)
    if rows is None:
        rows, size = measured_size(small)
    if rows <= max_rows and size <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def default_parallelism(spark: SparkSession) -> int:
    return int(spark.sparkContext.defaultParallelism)


