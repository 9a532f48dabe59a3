"""Intermediate tables in the cluster's shared folder, and names that cannot clash."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.lakehouse import checkpoint_root, discard, new_run_id

PACKS_PER_FILE = 4


def settle(frame: DataFrame, name: str, passing: list[str] | None = None, packs: bool = False) -> DataFrame:
    """Write ``frame`` as Parquet under the shared checkpoint folder and read it back.

    What follows no longer depends on the work before it, so a lost executor costs only
    its own tasks. Every call writes to a folder of its own. ``passing`` collects the folders
    that ``clear`` may remove once a later table has taken up what they hold.

    ``packs`` says that rows are megabytes large. Parquet buffers at least a hundred rows before it
    looks at their size, and reads up to 4,096 at a time, but never across files. So few go into each.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{name}-{new_run_id()}"
    writer = frame.write.option("compression", "zstd")
    if packs:
        writer = writer.option("maxRecordsPerFile", PACKS_PER_FILE)
    writer.parquet(path)
    if passing is not None:
        passing.append(path)
    return spark.read.schema(frame.schema).parquet(path)


def clear(frame: DataFrame, passing: list[str]) -> None:
    """Remove folders that ``settle`` has written in this run; ``frame`` gives the session."""
    while passing:
        discard(frame.sparkSession, passing.pop())


def settle_numbered(frame: DataFrame, number: str, name: str) -> DataFrame:
    """``settle`` with a further column ``number`` that no two rows share."""
    return settle(frame.withColumn(number, F.monotonically_increasing_id()), name)


def unused_name(columns: Iterable[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
