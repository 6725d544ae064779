"""Partitioned Parquet sinks, keyed upserts and resume helpers.

Tables are plain Parquet folders partitioned Hive-style (``col=value``). A
load writes with dynamic partition overwrite, so re-running a period replaces
exactly the partitions it produces and adds no rows. A partition folder
appears only when its job commits, which makes "the first partition not yet
written" a safe place to resume after a stop.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Spark's conditions for a table without data files; the second is that of tables written by a stream.
NO_FILES = ("UNABLE_TO_INFER_SCHEMA", "_LEGACY_ERROR_TEMP_1134")


#: Codec of stored tables: their long ids and repeated histories take much less room than with Spark's default.
COMPRESSION = "zstd"

#: Tasks, at most, that :func:`every_period` spreads the periods over for each part of the states.
MOST_PERIOD_TASKS = 200


def storage_root(spark: SparkSession) -> str:
    """The shared folder the session checkpoints to, where jobs keep their tables.

    It is read from the session (``spark.checkpoint.dir``). Only a local
    session without one gets a fresh temporary folder of its own; a cluster
    session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        configured = tempfile.mkdtemp(prefix="tablecraft-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_warehouse(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables under the session's storage root."""
    return f"{storage_root(spark)}/warehouse/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def partition_value(value) -> str:
    """The folder text Spark writes for a partition value."""
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def partition_path(path: str, column: str, value) -> str:
    return f"{path.rstrip('/')}/{column}={partition_value(value)}"


def partition_exists(spark: SparkSession, path: str, column: str, value) -> bool:
    return path_exists(spark, partition_path(path, column, value))


def written_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values (as folder text) of the committed partitions of a table."""
    if not path_exists(spark, path):
        return set()
    fs, jpath = _fs(spark, path)
    prefix = f"{column}="
    out = set()
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.add(name[len(prefix):])
    return out


def first_unwritten(spark: SparkSession, path: str, column: str, periods: Sequence):
    """Index of the first period whose partition is missing, or ``len(periods)``."""
    done = written_partitions(spark, path, column)
    for i, p in enumerate(periods):
        if partition_value(p) not in done:
            return i
    return len(periods)


def read_partition(
    spark: SparkSession, path: str, column: str, value, schema: StructType
) -> DataFrame:
    """One partition of a table with the partition column restored.

    Only that partition's folder is listed and read. A missing partition reads
    as an empty frame with the table's schema, which is how a load sees the
    empty state before its first period.
    """
    data_schema = StructType([f for f in schema.fields if f.name != column])
    part_type = next(f.dataType for f in schema.fields if f.name == column)
    target = partition_path(path, column, value)
    if path_exists(spark, target):
        df = spark.read.schema(data_schema).parquet(target)
    else:
        df = spark.createDataFrame([], data_schema)
    return df.withColumn(column, F.lit(value).cast(part_type)).select(*schema.fieldNames())


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A whole partitioned table read back with its declared column order and types.

    A partitioned write without rows leaves no data files; such a table is empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NO_FILES:
            raise
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    rebuild: bool = False,
    rebalance: bool = False,
) -> None:
    """Store a result by partition.

    By default only the partitions present in ``df`` are replaced (dynamic
    partition overwrite), so re-running a period adds no rows. They are replaced
    once all rows are written, so ``df`` may read what it replaces. ``rebuild``
    drops the whole table first, as a full rebuild should.

    ``rebalance`` is for frames that span many partition values: without it
    every task writes one file per value it holds, which on a large cluster
    means tasks times values small files. The rebalance hint shuffles rows by
    partition value, and adaptive execution cuts a large value into several
    files of the advisory size and merges small ones, so a value holding a
    third of the rows is still written by many tasks.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", COMPRESSION).partitionBy(*partition_by)
    if not rebuild:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_period(df: DataFrame, path: str, column: str, value) -> int:
    """Replace the partition of one period with ``df``, which holds that period only; return its rows.

    An empty result leaves an empty partition, so rows of an earlier run go and
    the period counts as loaded.
    """
    written = Observation()
    write_partitions(df.observe(written, F.count(F.lit(1)).alias("rows")), path, [column])
    rows = written.get.get("rows") or 0
    if not rows:
        schema = StructType([f for f in df.schema.fields if f.name != column])
        df.sparkSession.createDataFrame([], schema).write.mode("overwrite").parquet(partition_path(path, column, value))
    return rows


def move_table(spark: SparkSession, written: str, path: str) -> None:
    """Move a table that this run has written to its place, which must be free."""
    fs, source = _fs(spark, written)
    if path_exists(spark, path) or not fs.rename(source, _fs(spark, path)[1]):
        raise FileExistsError(f"cannot move {written} to {path}")


def write_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table."""
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)


def every_period(states: DataFrame, first: str, last: int, period: str) -> DataFrame:
    """Each row of ``states`` once for every period from its ``first`` to ``last``, numbered in ``period``.

    For tables that repeat what an entity has gathered, period after period.
    The states are stored once and read again for each period. So the repeated
    rows are not shuffled to bring a period together: a task makes rows of one
    period, and a period gets no more files than the stored states.
    """
    spark, path = states.sparkSession, new_warehouse(states.sparkSession, "states")
    write_table(states, path)
    states = spark.read.schema(states.schema).parquet(path)
    start = states.agg(F.min(first)).first()[0]
    start = last + 1 if start is None else min(start, last + 1)
    periods = spark.range(start, last + 1, 1, max(1, min(last + 1 - start, MOST_PERIOD_TASKS))).select(F.col("id").cast("int").alias(period))
    return states.crossJoin(periods.hint("shuffle_replicate_nl")).where(F.col(first) <= F.col(period))


def rows_by_period(rows: DataFrame, path: str, column: str) -> DataFrame:
    """Store rows by period and read them back, so that each period's load reads its own rows only."""
    write_partitions(rows, path, [column], rebuild=True, rebalance=True)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def upsert(target: DataFrame, updates: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Insert new keys, replace the rows of existing keys, keep every other row.

    An anti join drops the target rows that the updates replace; the union
    adds the updates. Both sides shuffle on the key only.
    """
    keys = list(keys)
    kept = target.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*target.columns))


def stage(df: DataFrame) -> DataFrame:
    """Materialise a frame reliably in the session's checkpoint folder.

    Used before a result overwrites a partition it was read from: the write
    then reads the checkpoint rather than the partition being replaced.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_periods(spark: SparkSession, path: str, column: str, periods: Sequence, load) -> list:
    """Run ``load(period)`` for each period from the first one not yet written.

    Periods whose partition already exists were committed by an earlier run and
    are skipped, so a stopped load resumes where it stopped. Returns the periods
    loaded now.
    """
    periods = list(periods)
    todo = periods[first_unwritten(spark, path, column, periods):]
    for p in todo:
        load(p)
    return todo
