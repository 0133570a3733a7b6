"""Corpus pipeline: toxicity filtering, boilerplate removal, near-deduplication, decontamination and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages except packing
preserve their input columns, regardless of column names, and all accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from deskroute.llm.corpus import read_corpus_table
from deskroute.llm.decontamination import drop_contaminated
from deskroute.llm.line_templates import TemplateTreeSettings, drop_template_lines
from deskroute.llm.near_duplicates import drop_near_duplicates
from deskroute.llm.packing import pack_documents
from deskroute.llm.queries import fit_toxicity_lexicon, load_packing_encoder
from deskroute.llm.toxicity import drop_toxic
from deskroute.sources.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity lexicon fitted on the labels in ``sf_dir``.

    Each row is classified only by its full text, so duplicates get the same result. Null and empty texts never match.
    """
    return drop_toxic(docs, fit_toxicity_lexicon(docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching a recurring template from all but the first document, and update ``n_chars``.

    Keeping the first prevents a group of near-duplicates from being removed entirely before the next stage can select
    one. A row is dropped only if all its words are removed. Duplicate rows and null or empty texts are preserved.
    """
    cleaned_df = drop_template_lines(docs, TemplateTreeSettings(keep_first=True))
    if "n_chars" not in docs.columns:
        return cleaned_df
    n_chars = coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return cleaned_df.withColumn("n_chars", n_chars)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each group of exact and near-duplicates.

    Identical rows collapse to one. Rows with no words or a null ID are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a passage from the benchmark in ``sf_dir``, including rows with null or duplicate IDs.

    Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and pack its segments, with their IDs, into 2048-token sequences.

    A null or empty text yields a segment with only the end token. Long texts are split into as many windows as needed.
    """
    return pack_documents(docs, load_packing_encoder())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
