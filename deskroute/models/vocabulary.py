"""TF-IDF over a fixed number of the most frequent stems and stem pairs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    col,
    desc,
    inline,
    lit,
    log,
    row_number,
    unwrap_udt,
)

from deskroute.functions.vectors import tfidf_vector
from deskroute.operators.terms import count_terms, with_terms
from deskroute.sources.inputs import create_small_df

CATEGORY_VOCAB_SIZE = 3000
PRIORITY_VOCAB_SIZE = 2000


def build_vocabulary_table(texts: DataFrame, size: int) -> DataFrame:
    """The ``size`` most frequent terms of ``clean_text``, numbered in code-point order, with their smoothed IDF."""
    # No term is empty, so an empty one in every text counts the texts in the same pass.
    counts = count_terms(texts, "")
    is_term = col("term") != ""
    leading = counts.orderBy(is_term, desc("occurrences"), "term").limit(size + 1)
    text_count = col("text_count")
    return (
        leading.withColumn("text_count", F.max("task_count").over(Window.partitionBy()))
        .filter(is_term)
        .select(
            "term",
            (row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
            "occurrences",
            "task_count",
            (log((1 + text_count) / (1 + col("task_count"))) + 1).alias("idf"),
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """Fitted terms and their IDF. Its size is chosen up front, so it can travel with every task."""

    terms: list[str]
    idf: list[float]

    @classmethod
    def fit(cls, texts: DataFrame, size: int) -> "Vocabulary":
        """Fit on the ``clean_text`` column."""
        return cls.from_table(build_vocabulary_table(texts, size))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Vocabulary":
        """From the rows of ``vocabulary_table``."""
        rows = sorted(table.select("term_index", "term", "idf").collect())
        return cls([row.term for row in rows], [row.idf for row in rows])

    @property
    def width(self) -> int:
        """The length of a vector. MLlib needs one slot even when there are no terms."""
        return max(len(self.terms), 1)

    @cached_property
    def _vectorizer(self) -> PipelineModel:
        terms = self.terms or [""]
        idf = Vectors.dense(self.idf or [0])
        return PipelineModel(
            [
                CountVectorizerModel.from_vocabulary(
                    terms, inputCol="terms", outputCol="term_counts"
                ),
                ElementwiseProduct(
                    scalingVec=idf, inputCol="term_counts", outputCol="scaled"
                ),
                Normalizer(inputCol="scaled", outputCol="tfidf"),
            ]
        )

    def with_tfidf(self, texts: DataFrame) -> DataFrame:
        """Add ``tfidf``, the sparse unit-length vector of ``clean_text``. Needs no shuffle and works on streams."""
        vectors = texts.withColumn(
            "tfidf", tfidf_vector("clean_text", self.terms, self.idf, self.width)
        )
        return vectors.withMetadata("tfidf", {"ml_attr": {"num_attrs": self.width}})

    def with_coverage(self, texts: DataFrame) -> DataFrame:
        """Add how many ``term_uses`` the ``clean_text`` has, repeats included, and how many are ``known_uses``."""
        counted = self._vectorizer.stages[0].transform(with_terms(texts))
        known = aggregate(
            unwrap_udt("term_counts")["values"],
            lit(0.0),
            lambda total, count: total + count,
        )
        uses = {
            "term_uses": F.size("terms").cast("long"),
            "known_uses": known.cast("long"),
        }
        return counted.withColumns(uses).drop("terms", "term_counts")

    def term_weights(self, texts: DataFrame, *keep: str) -> DataFrame:
        """The vectors in long form: the kept columns with ``term``, ``term_count`` and ``weight``."""
        counts = unwrap_udt("term_counts")
        weights = unwrap_udt("tfidf")
        entries = arrays_zip(
            counts["indices"].alias("term_index"),
            counts["values"].alias("count"),
            weights["values"].alias("weight"),
        )
        rows = self._vectorizer.transform(with_terms(texts)).select(
            *keep, inline(entries)
        )
        names = create_small_df(
            texts.sparkSession, enumerate(self.terms), "term_index int, term string"
        )
        named = rows.join(broadcast(names), "term_index")
        return named.select(
            *keep, "term", col("count").cast("int").alias("term_count"), "weight"
        )
