"""Models over small outcome tables made up for the tests."""

from carelake.plans.models import excess_readmission_classifier


def test_classifier_reads_outcomes_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(200).selectExpr(
        "md5(string(id)) AS readmission_bk_hash", "id % 3 = 0 AS is_excess_readmission",
        "IF(id % 2 = 0, 'HF', 'AMI') AS condition_code", "IF(id % 5 = 0, 'R', 'U') AS urban_rural",
        "int(id) AS bed_count", "id / 200D AS dual_eligible_pct", "0.1D AS acute_readmission_pct",
        "double(id) AS std_payment_per_capita")
    found = excess_readmission_classifier(rows.mapInArrow(counted, rows.schema))
    metrics = {r["metric"]: r["value"] for r in found.collect()}
    assert metrics["train_rows"] + metrics["test_rows"] == 200
    assert read.value == 200
