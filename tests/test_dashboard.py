"""The dashboard's facts and dimensions."""

import pytest

from carelake.lakehouse import Layers, PublishError
from carelake.plans import dashboard
from carelake.plans.silver import silver_frames


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_facts_name_the_members_that_plain_lookups_find(spark, sf, scale):
    layers = Layers.trial()
    silver = {feed: frame.cache() for feed, frame in silver_frames(spark, sf(scale)).items()}
    facts = dashboard.with_members(spark, dashboard.publish_model(spark, *silver.values(), layers), layers).collect()
    counties = {r.geography_code for r in spark.table(f"{layers.gold}.dim_county").collect()} - {None}
    place = {r.provider_number: (r.fips_state_code or "?") + (r.fips_county_code or "?")
             for r in silver["provider"].collect() if r.provider_number is not None}
    expected = {r.readmission_bk_hash: (r.facility_id, r.condition_code,
                                        place.get(r.facility_id) if place.get(r.facility_id) in counties else None)
                for r in silver["readmission"].collect()}
    assert len(facts) == len(expected)
    assert {r.readmission_bk_hash: (r.facility_id, r.condition_code, r.county_code) for r in facts} == expected
    for key, member in (("hospital_key", "facility_id"), ("condition_key", "condition_code"), ("county_key", "county_code")):
        pairs = {(r[key], r[member]) for r in facts}
        assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})


def test_members_keep_their_keys_and_new_ones_follow(spark):
    layer = Layers.trial().gold
    publish = lambda codes: dashboard.lakehouse.publish(spark, dashboard.keyed_members(
        spark, spark.createDataFrame([(c,) for c in codes], "code string"), "code", "code_key", layer, "dim"), layer, "dim")
    first = {r.code: r.code_key for r in publish(["b", "d", ""]).collect()}
    second = {r.code: r.code_key for r in publish(["a", "b", "c", "d", ""]).collect()}
    assert first[None] == second[None] == 0 and sorted(first.values()) == [0, 1, 2, 3]
    assert all(second[c] == first[c] for c in first) and sorted(second.values()) == list(range(6))


def test_facts_without_a_member_are_not_published(spark):
    dimension = spark.createDataFrame([(0,), (1,)], "code_key bigint")
    check = dashboard.members_exist({"code_key": dimension})
    assert check(dimension) == []
    with pytest.raises(PublishError):
        dashboard.lakehouse.publish(spark, spark.createDataFrame([(2,), (None,)], "code_key bigint"),
                                    Layers.trial().gold, "facts", [check])


def test_the_dashboard_reads_silver_that_was_written_once(spark, sf, monkeypatch):
    read, publish = [], dashboard.publish_model
    monkeypatch.setattr(dashboard, "publish_model", lambda spark, *silver: read.extend(silver) or publish(spark, *silver))
    dashboard.publish_dashboard_model(spark, sf("sf0.01"))
    assert len(read) == 3 and not any("_raw.parquet" in file for frame in read for file in frame.inputFiles())
