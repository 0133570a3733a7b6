"""The linear category model shared by naive Bayes and the SVM, plus naive Bayes training."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deskroute.functions.vectors import linear_scores, compute_tfidf_entries
from deskroute.labels import CATEGORIES, has_valid_label, label_index
from deskroute.models.training import argmax_label
from deskroute.models.vocabulary import Vocabulary
from deskroute.sources.inputs import create_small_df
from deskroute.sources.storage import read_table, require_complete, write_table

BAYES_SMOOTHING = 1.0

_MODEL_SCHEMA = (
    "name string, terms array<string>, idf array<double>, "
    "categories array<string>, weights array<array<double>>, intercepts array<double>"
)


@dataclass(frozen=True)
class CategoryModel:
    """Linear classifier that scores each category as ``intercept + dot(weights, tfidf)``."""

    name: str
    vocabulary: Vocabulary
    categories: list[str]
    weights: list[list[float]]
    intercepts: list[float]

    label = "category"

    def with_scores(self, texts: DataFrame) -> DataFrame:
        """Add a ``scores`` array computed from ``clean_text``, with one score per entry in ``categories``."""
        terms = self.vocabulary.terms
        idf = self.vocabulary.idf
        return texts.withColumn(
            "scores",
            linear_scores("clean_text", terms, idf, self.weights, self.intercepts),
        )

    def predict(
        self, texts: DataFrame, output: str = "predicted_category"
    ) -> DataFrame:
        """Add the highest-scoring category as the column ``output``."""
        return (
            self.with_scores(texts)
            .withColumn(output, argmax_label("scores", self.categories))
            .drop("scores")
        )

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``category`` and ``term`` with its ``weight`` and the category's ``intercept``."""
        rows = (
            (category, term, weight, intercept)
            for category, weights, intercept in zip(
                self.categories, self.weights, self.intercepts, strict=True
            )
            for term, weight in zip(self.vocabulary.terms, weights, strict=True)
        )
        return create_small_df(
            spark, rows, "category string, term string, weight double, intercept double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its vocabulary as a single row so they cannot get out of sync."""
        row = (
            self.name,
            self.vocabulary.terms,
            self.vocabulary.idf,
            self.categories,
            self.weights,
            self.intercepts,
        )
        write_table(create_small_df(spark, [row], _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryModel":
        """Load a model written by ``save``."""
        require_complete(spark, path, "category model", made_by="category_training")
        row = read_table(spark, path, _MODEL_SCHEMA).first()
        return cls(
            row.name,
            Vocabulary(row.terms, row.idf),
            row.categories,
            row.weights,
            row.intercepts,
        )


def _sum_tfidf_by_partition(tasks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the task count (``tasks``) and TF-IDF totals (``sums``) per partition and valid ``category``."""
    terms = vocabulary.terms
    idf = vocabulary.idf
    num_features = vocabulary.width

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(CATEGORIES), np.int64)
        sums = np.zeros((len(CATEGORIES), num_features))
        for batch in batches:
            labels = batch["label"].to_numpy()
            row_indices, term_indices, values = compute_tfidf_entries(
                batch["clean_text"], terms, idf
            )
            np.add.at(counts, labels, 1)
            np.add.at(
                sums.ravel(), labels[row_indices] * num_features + term_indices, values
            )
        yield pa.record_batch(
            {"category": list(CATEGORIES), "tasks": counts, "sums": list(sums)}
        ).filter(counts > 0)

    label = label_index("category", CATEGORIES).alias("label")
    labelled = tasks.filter(has_valid_label("category")).select("clean_text", label)
    return labelled.mapInArrow(
        aggregate_partition, "category string, tasks long, sums array<double>"
    )


def fit_naive_bayes(
    tasks: DataFrame, vocabulary: Vocabulary, smoothing: float = BAYES_SMOOTHING
) -> CategoryModel:
    """Fit multinomial naive Bayes in one aggregation. Unlike MLlib, this does not smooth the class priors."""
    partial_sums = _sum_tfidf_by_partition(tasks, vocabulary).groupBy("category")
    totals = partial_sums.agg(
        F.sum("tasks").alias("tasks"),
        Summarizer.sum(array_to_vector(col("sums"))).alias("sums"),
    )
    class_stats = sorted(totals.collect(), key=lambda row: row.category)
    smoothed_sums = [
        row.sums.toArray()[: len(vocabulary.terms)] + smoothing for row in class_stats
    ]
    class_counts = np.array([row.tasks for row in class_stats])
    return CategoryModel(
        "naive_bayes",
        vocabulary,
        categories=[row.category for row in class_stats],
        weights=[
            np.log(term_sums / term_sums.sum()).tolist() for term_sums in smoothed_sums
        ],
        intercepts=np.log(class_counts / class_counts.sum()).tolist(),
    )
