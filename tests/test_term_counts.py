"""Tests for aggregating term counts across Arrow batches."""

import pyarrow as pa

from deskroute.operators import terms
from deskroute.operators.terms import count_terms
from deskroute.sources.inputs import create_small_df
from tests.support import get_physical_plan, session_settings


def test_counts_terms_across_batches_without_explode(spark):
    df = create_small_df(
        spark, zip(["aa bb aa bb", "bb", None, "", "aa x bb"]), "clean_text string"
    ).repartition(1)
    counts_df = count_terms(df, "")
    assert "Generate" not in get_physical_plan(counts_df)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = sorted(count_terms(df, "").collect())
    assert actual == [
        ("", 4, 4),
        ("aa", 3, 2),
        ("aa bb", 3, 2),
        ("bb", 4, 3),
        ("bb aa", 1, 1),
    ]


def test_preaggregation_emits_each_term_once_per_flush(monkeypatch):
    monkeypatch.setattr(terms, "_COUNTS_HELD", 6)
    batches = [
        pa.record_batch({"term": ["common", f"rare{i}"], "uses": [2, 1]})
        for i in range(5)
    ]
    rows = pa.Table.from_batches(
        terms._preaggregate_term_counts(batches, ["uses"])
    ).to_pylist()
    assert [row["uses"] for row in rows if row["term"] == "common"] == [6, 4]
    assert [row["uses"] for row in rows if row["term"] != "common"] == [1] * 5
