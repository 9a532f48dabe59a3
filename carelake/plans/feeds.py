"""Declarative specifications of the three feeds.

A :class:`FeedSpec` says which source columns the silver job keeps, which strings mean
"no value", how columns are renamed and typed, and which columns form the business key.
The silver jobs in :mod:`carelake.plans.silver` are driven entirely by these specs plus
a few feed-specific derived columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

LINEAGE = ("source_data", "source_code", "load_timestamp")


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    bronze_table: str
    inputs: tuple[str, ...]
    null_tokens: tuple[str, ...]
    renames: tuple[tuple[str, str], ...]
    # silver column -> silver type, for typed columns (after renames)
    casts: tuple[tuple[str, str], ...]
    business_key: tuple[str, ...]
    # silver table columns, in order, with their declared types
    silver_columns: tuple[tuple[str, str], ...]
    date_columns: tuple[str, ...] = field(default=())

    @property
    def sk_column(self) -> str:
        return f"{self.feed}_sk"

    @property
    def hash_column(self) -> str:
        return f"{self.feed}_bk_hash"

    @property
    def silver_name(self) -> str:
        return f"silver.{self.feed}"

    @property
    def rename_map(self) -> dict[str, str]:
        return dict(self.renames)

    def silver_name_of(self, raw: str) -> str:
        return self.rename_map.get(raw, raw)

    def type_of_input(self, raw: str) -> str:
        """Silver type a raw input column is cast to ('string' when kept as text)."""
        return dict(self.casts).get(self.silver_name_of(raw), "string")


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    out = []
    for item in spec.split(","):
        name, typ = item.split()
        out.append((name, typ))
    return tuple(out)


# Null tokens per feed: the exact strings each delivery uses for "no value".
READMISSION_NULL_TOKENS = ("NA", "N/A", "", "Too Few to Report")
PROVIDER_NULL_TOKENS = ("NA", "N/A", "N")
MEDICARE_NULL_TOKENS = ("NA", "N/A", "NULL", "null", "", " ", "*")

READMISSION = FeedSpec(
    feed="readmission",
    bronze_table="readmission_raw",
    inputs=(
        "facility_name", "facility_id", "state", "measure_name", "number_of_discharges",
        "footnote", "excess_readmission_ratio", "predicted_readmission_rate",
        "expected_readmission_rate", "number_of_readmissions", "start_date", "end_date",
    ),
    null_tokens=READMISSION_NULL_TOKENS,
    renames=(("state", "state_code"),),
    casts=(
        ("start_date", "date"), ("end_date", "date"),
        ("number_of_discharges", "int"), ("number_of_readmissions", "int"),
        ("excess_readmission_ratio", "float"), ("predicted_readmission_rate", "float"),
        ("expected_readmission_rate", "float"),
    ),
    business_key=("facility_id", "condition_code", "start_date", "end_date"),
    silver_columns=_cols(
        "readmission_sk bigint, readmission_bk_hash string, facility_id string, "
        "facility_name string, state_code string, measure_name string, start_date date, "
        "end_date date, condition_name string, condition_code string, performance_year int, "
        "number_of_discharges int, number_of_readmissions int, excess_readmission_ratio float, "
        "predicted_readmission_rate float, expected_readmission_rate float, "
        "is_excess_readmission boolean, footnote string, source_code string, "
        "source_data string, load_timestamp timestamp"
    ),
    date_columns=("start_date", "end_date"),
)

PROVIDER = FeedSpec(
    feed="provider",
    bronze_table="provider_raw",
    inputs=(
        "prvdr_num", "fac_name", "city_name", "state_cd", "zip_cd", "fips_state_cd",
        "fips_cnty_cd", "cbsa_cd", "cbsa_urbn_rrl_ind", "prvdr_ctgry_cd",
        "prvdr_ctgry_sbtyp_cd", "gnrl_fac_type_cd", "bed_cnt", "crtfd_bed_cnt",
        "crtfctn_dt", "orgnl_prtcptn_dt", "pgm_trmntn_cd",
    ),
    null_tokens=PROVIDER_NULL_TOKENS,
    renames=(
        ("prvdr_num", "provider_number"), ("fac_name", "facility_name"),
        ("state_cd", "state_code"), ("zip_cd", "zip_code"),
        ("fips_state_cd", "fips_state_code"), ("fips_cnty_cd", "fips_county_code"),
        ("cbsa_cd", "cbsa_code"), ("cbsa_urbn_rrl_ind", "cbsa_urban_rural_ind"),
        ("prvdr_ctgry_cd", "provider_category_code"),
        ("prvdr_ctgry_sbtyp_cd", "provider_category_subtype_code"),
        ("gnrl_fac_type_cd", "general_facility_type_code"), ("bed_cnt", "bed_count"),
        ("crtfd_bed_cnt", "certified_bed_count"), ("crtfctn_dt", "certification_date"),
        ("orgnl_prtcptn_dt", "original_participation_date"),
        ("pgm_trmntn_cd", "program_termination_code"),
    ),
    casts=(
        ("bed_count", "int"), ("certified_bed_count", "int"),
        ("certification_date", "date"), ("original_participation_date", "date"),
    ),
    business_key=("provider_number",),
    silver_columns=_cols(
        "provider_sk bigint, provider_bk_hash string, provider_number string, "
        "facility_name string, city_name string, state_code string, zip_code string, "
        "fips_state_code string, fips_county_code string, cbsa_code string, "
        "cbsa_urban_rural_ind string, cbsa_urban_rural_ind_std string, "
        "provider_category_code string, provider_category_subtype_code string, "
        "general_facility_type_code string, bed_count int, certified_bed_count int, "
        "certification_date date, original_participation_date date, "
        "program_termination_code string, source_code string, source_data string, "
        "load_timestamp timestamp"
    ),
    date_columns=("crtfctn_dt", "orgnl_prtcptn_dt"),
)

MEDICARE = FeedSpec(
    feed="medicare",
    bronze_table="geovar_raw",
    inputs=(
        "year", "bene_geo_lvl", "bene_geo_desc", "bene_geo_cd", "bene_age_lvl",
        "benes_total_cnt", "benes_ffs_cnt", "bene_dual_pct", "bene_feml_pct",
        "bene_male_pct", "bene_race_wht_pct", "bene_race_black_pct",
        "bene_race_hspnc_pct", "bene_race_othr_pct", "acute_hosp_readmsn_cnt",
        "acute_hosp_readmsn_pct", "tot_mdcr_pymt_pc", "tot_mdcr_stdzd_pymt_pc",
        "er_visits_per_1000_benes",
    ),
    null_tokens=MEDICARE_NULL_TOKENS,
    renames=(
        ("year", "performance_year"), ("bene_geo_lvl", "geography_level"),
        ("bene_geo_desc", "geography_name"), ("bene_geo_cd", "geography_code"),
        ("bene_age_lvl", "beneficiary_age_level"), ("benes_total_cnt", "total_beneficiaries"),
        ("benes_ffs_cnt", "ffs_beneficiaries_count"), ("bene_dual_pct", "dual_eligible_pct"),
        ("bene_feml_pct", "female_beneficiary_pct"), ("bene_male_pct", "male_beneficiary_pct"),
        ("bene_race_wht_pct", "white_beneficiary_pct"),
        ("bene_race_black_pct", "black_beneficiary_pct"),
        ("bene_race_hspnc_pct", "hispanic_beneficiary_pct"),
        ("bene_race_othr_pct", "other_race_beneficiary_pct"),
        ("acute_hosp_readmsn_cnt", "acute_readmission_count"),
        ("acute_hosp_readmsn_pct", "acute_readmission_pct"),
        ("tot_mdcr_pymt_pc", "medicare_payment_per_capita"),
        ("tot_mdcr_stdzd_pymt_pc", "standardized_medicare_payment_per_capita"),
        ("er_visits_per_1000_benes", "er_visits_per_1000_beneficiaries"),
    ),
    casts=(
        ("performance_year", "int"), ("total_beneficiaries", "bigint"),
        ("ffs_beneficiaries_count", "bigint"), ("dual_eligible_pct", "double"),
        ("female_beneficiary_pct", "double"), ("male_beneficiary_pct", "double"),
        ("white_beneficiary_pct", "double"), ("black_beneficiary_pct", "double"),
        ("hispanic_beneficiary_pct", "double"), ("other_race_beneficiary_pct", "double"),
        ("acute_readmission_count", "bigint"), ("acute_readmission_pct", "double"),
        ("medicare_payment_per_capita", "double"),
        ("standardized_medicare_payment_per_capita", "double"),
        ("er_visits_per_1000_beneficiaries", "double"),
    ),
    business_key=("performance_year", "geography_name", "beneficiary_age_level"),
    silver_columns=_cols(
        "medicare_sk bigint, medicare_bk_hash string, performance_year int, "
        "geography_level string, geography_name string, geography_code string, "
        "state_code string, county_name string, beneficiary_age_level string, "
        "total_beneficiaries bigint, ffs_beneficiaries_count bigint, dual_eligible_pct double, "
        "female_beneficiary_pct double, male_beneficiary_pct double, "
        "white_beneficiary_pct double, black_beneficiary_pct double, "
        "hispanic_beneficiary_pct double, other_race_beneficiary_pct double, "
        "acute_readmission_count bigint, acute_readmission_pct double, "
        "medicare_payment_per_capita double, standardized_medicare_payment_per_capita double, "
        "er_visits_per_1000_beneficiaries double, source_code string, source_data string, "
        "load_timestamp timestamp"
    ),
)

FEEDS: dict[str, FeedSpec] = {s.feed: s for s in (READMISSION, PROVIDER, MEDICARE)}

# Condition codes of the readmission programme and their names. THA/TKA and HIP-KNEE are
# two spellings of the same hip/knee arthroplasty measure.
CONDITION_NAMES: tuple[tuple[str, str], ...] = (
    ("AMI", "Acute Myocardial Infarction"),
    ("COPD", "Chronic Obstructive Pulmonary Disease"),
    ("HF", "Heart Failure"),
    ("PN", "Pneumonia"),
    ("CABG", "Coronary Artery Bypass Graft Surgery"),
    ("THA/TKA", "Total Hip and/or Total Knee Arthroplasty"),
    ("HIP-KNEE", "Total Hip and/or Total Knee Arthroplasty"),
)

# Measure names look like READM-30-HF-HRRP; group 1 is the condition code.
MEASURE_PATTERN = r"READM-\d+-(.*)-HRRP"
