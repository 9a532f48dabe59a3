"""Layered tables (bronze, silver, gold) on plain Parquet with atomic replacement.

A table lives in the session catalog as ``<layer>.<name>`` and points at one folder of
Parquet files. A refresh never overwrites that folder: it writes a new version folder
beside it, checks it, and only then repoints the catalog entry with
``ALTER TABLE ... SET LOCATION``. A failed write or failed check leaves the previous
version in place and readable, and the half-written folder (created by this run) is
removed. A new version may bring further columns; one that lacks a column or changes its
type is refused, since it would break the table's readers.

The root of all layers is read from the session: ``spark.carelake.lakehouse.dir`` if
set, otherwise Spark's own ``spark.sql.warehouse.dir``. On a cluster both point at
shared storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROOT_CONF = "spark.carelake.lakehouse.dir"


@dataclass(frozen=True)
class Layers:
    """Names of the layer databases. A prefix keeps environments in one catalog apart."""

    prefix: str = ""

    @classmethod
    def trial(cls) -> Layers:
        """New, empty layers for a run that must not touch the ones in use."""
        return cls(f"trial_{uuid.uuid4().hex[:12]}_")

    @property
    def bronze(self) -> str:
        return f"{self.prefix}bronze"

    @property
    def silver(self) -> str:
        return f"{self.prefix}silver"

    @property
    def gold(self) -> str:
        return f"{self.prefix}gold"


def lakehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(ROOT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints and lineage cuts.

    Uses the cluster's ``spark.checkpoint.dir``; only when that is unset (as in a bare
    local session) does it fall back to a folder under the lakehouse root.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{lakehouse_root(spark)}/_checkpoints"


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def table_folder(spark: SparkSession, layer: str, name: str) -> str:
    return f"{lakehouse_root(spark)}/{layer}.db/{name}"


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def ensure_layer(spark: SparkSession, layer: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION "
              f"'{_quote(lakehouse_root(spark) + '/' + layer + '.db')}'")


def location(spark: SparkSession, layer: str, name: str) -> str:
    """The folder that readers of ``layer.name`` see now."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {layer}.{name}")
    return details.filter("col_name = 'Location'").first()["data_type"]


def column_changes(spark: SparkSession, layer: str, name: str, version: str) -> tuple[list[str], list[str]]:
    """What a version would change in the columns of ``layer.name``: additions (as column
    definitions) and problems (columns lost or of another type)."""
    if not spark.catalog.tableExists(f"{layer}.{name}"):
        return [], []
    old = {f.name.lower(): f.dataType.simpleString() for f in spark.table(f"{layer}.{name}").schema}
    new = {f.name.lower(): f for f in spark.read.parquet(version).schema}
    added = [f"`{f.name}` {f.dataType.simpleString()}" for key, f in new.items() if key not in old]
    problems = [f"column {key} is missing" for key in old if key not in new]
    problems += [f"column {key} was {kind}, is {new[key].dataType.simpleString()}" for key, kind in old.items()
                 if key in new and new[key].dataType.simpleString() != kind]
    return added, problems


def point_table(spark: SparkSession, layer: str, name: str, location: str) -> None:
    """Create ``layer.name`` over ``location`` or repoint it there (metadata only)."""
    ensure_layer(spark, layer)
    qualified = f"{layer}.{name}"
    if spark.catalog.tableExists(qualified):
        added, problems = column_changes(spark, layer, name, location)
        if problems:
            raise PublishError(f"{qualified} not repointed: " + "; ".join(problems))
        if added:  # NULL in the version that readers still see
            spark.sql(f"ALTER TABLE {qualified} ADD COLUMNS ({', '.join(added)})")
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{_quote(location)}'")
        spark.catalog.refreshTable(qualified)
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{_quote(location)}'")


def create_table(spark: SparkSession, layer: str, name: str, columns: Sequence[tuple[str, str]]) -> None:
    """Create ``layer.name`` empty with its declared columns; an existing table stays as it is."""
    ensure_layer(spark, layer)
    declared = ", ".join(f"`{column}` {kind}" for column, kind in columns)
    folder = f"{table_folder(spark, layer, name)}/declared"
    make_folder(spark, folder)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {layer}.{name} ({declared}) USING parquet LOCATION '{_quote(folder)}'")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder where it is missing."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hpath)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (never a path taken from outside)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


class PublishError(RuntimeError):
    """A new table version failed its checks and was not published."""


def not_null_check(columns: Sequence[str]) -> Callable[[DataFrame], list[str]]:
    """A check that fails when any of ``columns`` holds a NULL (one aggregate pass)."""

    def check(df: DataFrame) -> list[str]:
        if not columns:
            return []
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
        return [f"{c} has {row[c]} NULL values" for c in columns if row[c]]

    return check


def stage(spark: SparkSession, df: DataFrame, layer: str, name: str) -> str:
    """Write ``df`` as a new, not yet visible version of ``layer.name``; return its folder."""
    version = f"{table_folder(spark, layer, name)}/v={new_run_id()}"
    try:
        df.write.mode("errorifexists").format("parquet").save(version)
    except Exception:
        _remove_own_folder(spark, version)
        raise
    return version


def discard(spark: SparkSession, version: str) -> None:
    """Drop a staged version that this run wrote and will not publish."""
    _remove_own_folder(spark, version)


def promote(spark: SparkSession, layer: str, name: str, version: str) -> DataFrame:
    """Make a staged version the table readers see (a catalog metadata change)."""
    point_table(spark, layer, name, version)
    return spark.table(f"{layer}.{name}")


def publish(
    spark: SparkSession,
    df: DataFrame,
    layer: str,
    name: str,
    checks: Sequence[Callable[[DataFrame], list[str]]] = (),
) -> DataFrame:
    """Write ``df`` as a new version of ``layer.name`` and switch readers to it atomically.

    The new version is checked on the written files (cheap column scans, no recompute of
    ``df``). Any failed check raises :class:`PublishError` and the catalog keeps pointing
    at the previous version.
    """
    version = stage(spark, df, layer, name)
    try:
        written = spark.read.parquet(version)
        problems = [p for check in checks for p in check(written)]
        problems += column_changes(spark, layer, name, version)[1]
    except Exception:
        discard(spark, version)
        raise
    if problems:
        discard(spark, version)
        raise PublishError(f"{layer}.{name} not published: " + "; ".join(problems))
    return promote(spark, layer, name, version)
