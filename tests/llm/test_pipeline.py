"""Tests for each corpus pipeline stage and for the queries that train models on the sample tables."""

import random
import zlib

import pytest

import corpus_pipeline
from deskroute.llm import queries
from deskroute.sources.inputs import create_small_df
from deskroute.sources.storage import materialize
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_long_row,
    generate_words,
    generate_text_rows,
)
from tests.support import read_parquet_rows


def write_corpus(
    spark, corpus_dir, rows: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    docs = documents(spark, rows).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_small_df(spark, items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    texts, benchmark_text = dict(generate_text_rows(150, words=(60, 120))), " ".join(
        generate_words(random.Random(9), 20)
    )
    toxic_ids = range(0, 150, 10)
    footer_ids = range(1, 150, 10)
    # "zubrak" is a synthetic stand-in for a toxic word.
    texts |= {doc_id: f"{texts[doc_id]} zubrak zubrak" for doc_id in toxic_ids}
    texts |= {
        doc_id: f"{texts[doc_id]}\nCopyright {1990 + doc_id} by the publisher"
        for doc_id in footer_ids
    }
    texts |= {
        200: texts[2],
        201: f"{texts[3]} again",
        4: f"{texts[4]} {benchmark_text}",
    }
    rows = [*texts.items(), *EDGE_CASE_ROWS, generate_long_row(5_000)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n in toxic_ids)) for n in range(120)],
        [(1, benchmark_text)],
    )
    removed_ids = {
        "toxicity": toxic_ids,
        "line_dedup": [],
        "near_dedup": [200, 201, 9006, 9007],
        "decontamination": [4],
    }

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_docs, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        assert to_multiset(docs.select("doc_id")) + to_multiset(
            zip(removed_ids[name])
        ) == to_multiset(input_docs.select("doc_id"))
    assert [row.doc_id for row in docs.filter("text LIKE '%Copyright%'").collect()] == [
        footer_ids[0]
    ]
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    assert to_multiset(
        pack(spark, docs, corpus_dir).filter("start = 0").select("doc_id")
    ) == to_multiset(docs.select("doc_id"))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


@pytest.fixture(scope="module")
def labels(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row for row in read_parquet_rows(f"{sample_dir}/labels.parquet")
    }


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_toxicity_classifier_meets_held_out_f1_threshold(spark, sample_dir, labels):
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    confusion = to_multiset(
        (labels[row.doc_id]["toxic"], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.8
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 7) == 2) for row in rows)
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_quality_predictions_match_labels(spark, sample_dir, labels):
    rows = (
        queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    )
    is_correct = [
        row.kept == labels[row.doc_id]["quality"]
        for row in rows
        if row.doc_id in labels
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
