"""Keying operators: latest row per business key and dense surrogate keys.

Both are written so that a key holding a third of all rows does not land whole in one
task: the latest-row rule is an aggregate with a map-side partial step, and surrogate
numbering partitions by a prefix of a uniformly distributed hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
RUN_BYTES = 32 << 20


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL lowest).

    ``order`` lists columns compared left to right, like a descending sort with NULLs
    last. Pass every column that can differ between rows of one key so the choice is
    total and the result does not depend on partitioning or arrival order.

    Written as ``row_number() = 1`` over the key, which Spark plans as a partial group
    limit before the shuffle and a final one after it: every map task forwards at most
    one row per key, so a hot key is cut down before it moves.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [(F.col(o) if isinstance(o, str) else o).desc_nulls_last() for o in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def _latest_rows(rows: pa.Table, key: str, order: Sequence[str]) -> pa.Table:
    """The first row of each key, greatest ``order`` tuple first (NULL lowest)."""
    rows = rows.combine_chunks()
    code = pc.dictionary_encode(rows[key].combine_chunks(), null_encoding="encode").indices
    ranked = pa.table([code, *[rows[c] for c in order]], names=["code", *[f"o{i}" for i in range(len(order))]])
    place = pc.sort_indices(ranked, [("code", "ascending"), *[(f"o{i}", "descending") for i in range(len(order))]],
                            null_placement="at_end").to_numpy()
    sorted_codes = code.to_numpy()[place]
    first = np.ones(len(place), bool)
    first[1:] = sorted_codes[1:] != sorted_codes[:-1]
    return rows.take(pa.array(np.sort(place[first])))


def drop_outdated(df: DataFrame, key: str, order: Sequence[str], run_bytes: int = RUN_BYTES) -> DataFrame:
    """Leave out rows that a later one of the same key follows within a run of about ``run_bytes``.

    The latest row of each key always stays, so :func:`latest_per_key` gives the same result.
    Nothing moves between tasks, and a task holds one run at a time however much it reads.
    ``order`` names flat columns.
    """

    def thin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= run_bytes:
                left = _latest_rows(pa.Table.from_batches(held), key, order)
                held, size = left.to_batches(), left.nbytes
                if size > run_bytes // 2:  # few rows repeat a key here
                    yield from held
                    held, size = [], 0
        if held:
            yield from _latest_rows(pa.Table.from_batches(held), key, order).to_batches()

    return df.mapInArrow(thin, df.schema)


def assign_dense_keys(
    df: DataFrame,
    key: str,
    sk_column: str,
    prefix_hex_digits: int = 3,
) -> DataFrame:
    """Number rows 1..n by ascending ``key`` without moving all rows to one task.

    ``key`` must be a hex hash (uniform). Rows are bucketed on its first
    ``prefix_hex_digits`` digits (at most 16**digits buckets, 4,096 by default). The
    bucket sizes form a table of bounded size whose running sum gives each bucket's
    offset; it is broadcast. Within a bucket, ``row_number`` over the key adds the rest.
    The result equals a global ``row_number() OVER (ORDER BY key)``.
    """
    bucket = F.conv(F.substring(F.lower(F.col(key)), 1, prefix_hex_digits), 16, 10).cast("int")
    with_bucket = df.withColumn("__bucket", F.coalesce(bucket, F.lit(-1)))
    sizes = with_bucket.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__bucket",
        (F.sum("__n").over(Window.orderBy("__bucket")) - F.col("__n")).alias("__offset"),
    )
    # offsets has at most 16**prefix_hex_digits + 1 rows, so broadcasting it is bounded.
    within = Window.partitionBy("__bucket").orderBy(F.col(key), *[
        F.col(f"`{c}`") for c in df.columns if c != key
    ])
    return (
        with_bucket.join(F.broadcast(offsets), "__bucket")
        .withColumn(sk_column, (F.col("__offset") + F.row_number().over(within)).cast("bigint"))
        .drop("__bucket", "__offset")
    )


def assign_distinct_ids(df: DataFrame, sk_column: str) -> DataFrame:
    """Distinct, never-NULL 64-bit ids in the same pass (values are not dense)."""
    return df.withColumn(sk_column, F.monotonically_increasing_id())
