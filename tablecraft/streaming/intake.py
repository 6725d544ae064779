"""Take in the files that a source table gained since the last call, each once.

Spark's file source remembers in its checkpoint which files it has read. A
delivery is what one batch brings; it is stored under its own number, so a
delivery that was stopped halfway replaces itself when it is read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablecraft.sources.schemas import SOURCES
from tablecraft.streaming.hits import run_until_done


def take_new_files(
    spark: SparkSession,
    root: str,
    name: str,
    checkpoint: str,
    store: Callable[[DataFrame, int], None],
    files_per_delivery: int = 10_000,
) -> None:
    """Pass the rows of new files of table ``name`` to ``store(rows, delivery number)``.

    Files count by path: they may be added, however old, but not rewritten in place.
    """
    raw = (
        spark.readStream.schema(SOURCES[name])
        .option("maxFilesPerTrigger", files_per_delivery)
        .option("maxFileAge", "36500d")
        .parquet(f"{root.rstrip('/')}/{name}[.]parquet")  # a pattern, as the source may be a single file
    )
    run_until_done(
        raw.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
