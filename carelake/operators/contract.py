"""Table contracts: declared column lists, types and NOT NULL keys.

Stock Parquet tables ignore NOT NULL and do not pin a schema on overwrite, so the
contract is enforced here: :func:`conform` shapes a result to the declared columns, and
:func:`validate_contract` reports, in one aggregate pass, whether a result satisfies it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Columns = Sequence[tuple[str, str]]


def conform(df: DataFrame, columns: Columns) -> DataFrame:
    """Select the declared columns in order, cast to their types; a missing column raises."""
    missing = [c for c, _ in columns if c not in df.columns]
    if missing:
        raise ValueError(f"result lacks declared columns {missing}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns])


def validate_contract(df: DataFrame, table: str, columns: Columns,
                      not_null: Sequence[str]) -> DataFrame:
    """One row per declared column: position, declared and actual type, NULL count, ok.

    The NULL counts of all present columns come from a single aggregate over ``df``;
    the per-column rows are produced by unpivoting that one row inside Spark.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    present = [c for c, _ in columns if c in actual]
    spark = df.sparkSession
    if present:
        counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                          for i, c in enumerate(present)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
            for i, c in enumerate(present)])).alias("s")).select("s.*")
    else:
        stacked = spark.createDataFrame([], "column_name string, nulls bigint")
    declared = spark.createDataFrame(
        [(table, i + 1, c, t, actual.get(c), c in not_null) for i, (c, t) in enumerate(columns)],
        "table string, position int, column_name string, declared_type string, "
        "actual_type string, not_null boolean",
    )
    ok = (F.col("actual_type").isNotNull() & (F.col("actual_type") == F.col("declared_type"))
          & (~F.col("not_null") | (F.coalesce(F.col("nulls"), F.lit(0)) == 0)))
    # ``declared`` has one row per declared column, so broadcasting it is bounded.
    return (
        stacked.join(F.broadcast(declared), "column_name", "right")
        .select("table", "position", "column_name", "declared_type", "actual_type",
                F.col("nulls").cast("bigint").alias("nulls"), "not_null",
                F.coalesce(ok, F.lit(False)).alias("ok"))
    )


def contract_checks(columns: Columns, not_null: Sequence[str]) -> list[Callable[[DataFrame], list[str]]]:
    """Checks for :func:`carelake.lakehouse.publish`: declared types and NULL-free keys."""

    def check(df: DataFrame) -> list[str]:
        report = validate_contract(df, "candidate", columns, not_null)
        bad = report.filter(~F.col("ok")).collect()  # at most one row per declared column
        return [f"{r.column_name}: declared {r.declared_type}, got {r.actual_type}, "
                f"{r.nulls} NULLs" for r in bad]

    return [check]
