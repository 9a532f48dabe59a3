"""Tables whose rows are megabytes large go into files of few rows. All texts are made up for the tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.lakehouse import checkpoint_root
from carelake.llm import masked_lm, repeats
from carelake.llm.storage import PACKS_PER_FILE


def rows_by_file(spark, name, known=frozenset()):
    files = set(Path(checkpoint_root(spark).removeprefix("file:")).glob(f"corpus/{name}-*/*.parquet")) - known
    return {f: pq.read_metadata(f).num_rows for f in files}


@pytest.fixture
def texts(spark):
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda k: F.hex(F.xxhash64("id", k % 50))))
    return spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), words.alias("text"))


@pytest.mark.parametrize("unit", [repeats.WORDS, repeats.BYTES])
def test_packs_and_answers_fill_small_files(spark, texts, unit, monkeypatch):
    monkeypatch.setattr(repeats, "PACK_BYTES", 1000)
    tables = ("packs", "stretches", "windows")
    before = {table: frozenset(rows_by_file(spark, table)) for table in tables}
    assert repeats.without_repeats(texts.union(texts).coalesce(1), unit).count() == 80
    for table in tables:
        assert max(rows_by_file(spark, table, before[table]).values()) <= PACKS_PER_FILE


def test_packs_of_the_language_model_fill_small_files(spark, texts, monkeypatch):
    monkeypatch.setattr(masked_lm, "PACK_BYTES", 1000)
    before = frozenset(rows_by_file(spark, "packs"))
    assert masked_lm.score(texts, masked_lm.start_weights()).count() == 40
    assert max(rows_by_file(spark, "packs", before).values()) <= PACKS_PER_FILE
