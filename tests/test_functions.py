"""Edge cases of the column functions and derivations, with small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions.cleaning import (
    business_key_hash,
    cast_value,
    nullify,
    normalize_name,
    parse_date,
    proper_case,
)
from carelake.operators.columns import rename_columns
from carelake.plans.silver import (
    derive_county_name,
    derive_performance_year,
    derive_state_code,
    extract_condition_code,
    flag_excess_readmission,
    recode_urban_rural,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_name():
    assert normalize_name(" Facility  Name ") == "facility_name"
    assert normalize_name("Rate (%)") == "rate"
    assert normalize_name("_rescued_data") == "rescued_data"
    assert normalize_name("Año") == "a_o"
    assert normalize_name("PRVDR_NUM") == "prvdr_num"
    assert normalize_name(normalize_name("Facility ID")) == "facility_id"


def test_rename_chains_and_skips(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_columns(df, {"a": "x", "x": "y", "absent": "k"}).columns == ["y", "b"]


def test_tokens_match_exactly(spark):
    assert one_col(spark, ["NA", " NA", "na", None], lambda c: nullify(c, ["NA"])) == [None, " NA", "na", None]


def test_integer_parsing(spark):
    assert one_col(spark, [" 12 ", "12.0", "1,234", "3000000000", "-7"], lambda c: cast_value(c, "int")) == \
        [12, None, None, None, -7]


def test_float_parsing(spark):
    got = one_col(spark, ["0.9212", "NaN", "1.5f", "abc", None], lambda c: cast_value(c, "float"))
    assert abs(got[0] - 0.9212) < 1e-6 and got[1] != got[1] and got[2:] == [None, None, None]


def test_dates(spark):
    good = one_col(spark, ["06/30/2022", "2022/06/30", "20220630"], parse_date)
    assert good == [dt.date(2022, 6, 30)] * 3
    assert one_col(spark, ["2022-06-30", "6/30/2022", "06/30/22", "02/30/2022"], parse_date) == [None] * 4


def test_performance_year_is_strict(spark):
    assert one_col(spark, ["06/30/2022", "20220630"], derive_performance_year) == [2022, None]


def test_business_key_hash(spark):
    df = spark.createDataFrame([("010001", "HF", dt.date(2019, 7, 1), dt.date(2022, 6, 30))],
                               "a string, b string, c date, d date")
    assert df.select(business_key_hash(["a"])).first()[0] == "efddc032eccbd28709d934adf351ca67"
    assert df.select(business_key_hash(["a", "b", "c", "d"])).first()[0] == "3ffafe2d7e4494f625224ef397023d98"
    nulls = spark.createDataFrame([(None, None), ("a", None)], "x string, y string")
    assert nulls.select(business_key_hash(["x", "y"])).first()[0] == "d41d8cd98f00b204e9800998ecf8427e"
    same = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    assert len({r[0] for r in same.select(business_key_hash(["x", "y", "z"])).collect()}) == 1


def test_medicare_hash(spark):
    df = spark.createDataFrame([(2022, "AL-Autauga", "All")], "y int, g string, a string")
    assert df.select(business_key_hash(["y", "g", "a"])).first()[0] == "014e8ed81048b9c76ab15e84b2464015"


def test_state_and_county(spark):
    df = spark.createDataFrame(
        [("State", "AL"), ("COUNTY", "AL-Autauga"), ("National", "National"),
         ("County", "AK-Yukon-Koyukuk"), ("County", "ZZ")], "l string, d string")
    got = [(r[0], r[1]) for r in df.select(derive_state_code("l", "d"), derive_county_name("l", "d")).collect()]
    assert got == [("AL", None), ("AL", "Autauga"), (None, None), ("AK", "Yukon"), ("ZZ", None)]


def test_urban_rural(spark):
    assert one_col(spark, ["001", "002", "R", "1", None], recode_urban_rural) == ["U", "R", "R", "1", None]


def test_condition_code(spark):
    got = one_col(spark, ["READM-30-HIP-KNEE-HRRP", "READM-30-XYZ-HRRP", "OTHER", None,
                          "READM-30-HF-HRRP ", "readm-30-hf-hrrp"], extract_condition_code)
    assert got == ["HIP-KNEE", "XYZ", "", None, "HF", ""]


def test_excess_flag_is_32_bit(spark):
    got = one_col(spark, [1.0001, 0.9999, 1.0, 1.00000001, None, float("nan")],
                  lambda c: flag_excess_readmission(c.cast("float")), "double")
    assert got == [True, False, None, None, None, True]


def test_proper_case(spark):
    assert one_col(spark, ["ST. MARY'S WINSTON-SALEM"], proper_case) == ["St. Mary's Winston-salem"]
