"""Lasting bronze tables: loading, late headers, withdrawals, and what they change in silver."""

import math

import pytest

from carelake import lakehouse
from carelake.lakehouse import Layers

HEADER = "Facility ID,State,Measure Name,Facility Name"
PINNED = ["facility_name", "facility_id", "state", "measure_name"]


def rows_of(spark, table):
    return sorted(((r.source_data, r.facility_id, r.state, r.rescued_data is not None)
                   for r in spark.table(table.name).collect()), key=str)


def silver_rows(frame, spec):
    apart = {spec.sk_column, spec.hash_column, "source_data", "load_timestamp"}
    columns = [c for c, _ in spec.silver_columns if c not in apart]
    plain = lambda v: "NaN" if isinstance(v, float) and math.isnan(v) else v
    return {r[spec.hash_column]: {c: plain(r[c]) for c in columns} for r in frame.collect()}


def expected_changes(before, after, gone="removed"):
    """Differences of two mappings from hash to row, in plain Python."""
    found = set()
    for key in before.keys() | after.keys():
        if key not in before:
            found.add((key, "added", ()))
        elif key not in after:
            found.add((key, gone, ()))
        elif before[key] != after[key]:
            found.add((key, "changed", tuple(c for c in before[key] if before[key][c] != after[key][c])))
    return found


def test_publishing_may_add_columns_but_not_change_them(spark):
    layer = Layers.trial().silver
    lakehouse.publish(spark, spark.range(3).selectExpr("id", "'x' AS name"), layer, "t")
    wider = lakehouse.publish(spark, spark.range(4).selectExpr("id", "id * 2 AS twice", "'y' AS name"), layer, "t")
    assert sorted(r.twice for r in wider.collect()) == [0, 2, 4, 6]
    for broken in ("id", "name"), ("id", "CAST(id AS string) AS twice", "name"):
        with pytest.raises(lakehouse.PublishError):
            lakehouse.publish(spark, spark.table(f"{layer}.t").selectExpr(*broken), layer, "t")
    assert sorted(map(tuple, spark.table(f"{layer}.t").select("id", "twice", "name").collect())) == [
        (i, 2 * i, "y") for i in range(4)]
