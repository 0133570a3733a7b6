"""Feature engineering jobs for the classifiers: tokens, stems, terms, TF-IDF weights, splits and folds."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, row_number, size, when

from deskroute.functions.text import extract_content_words, tokenize_letters
from deskroute.labels import VALID_LABELS, has_valid_label
from deskroute.models.vocabulary import (
    CATEGORY_VOCAB_SIZE,
    PRIORITY_VOCAB_SIZE,
    Vocabulary,
    build_vocabulary_table,
)
from deskroute.operators.cleaning import (
    cleaned,
    preprocess_tasks,
    with_clean_text,
    filter_tasks_with_content,
)
from deskroute.operators.evaluation import comparable
from deskroute.operators.sampling import (
    compute_class_weights,
    with_fold,
    with_train_test_split,
)
from deskroute.operators.terms import (
    count_terms,
    estimate_frequent_terms,
    build_stem_table,
)
from deskroute.session import run_concurrently
from deskroute.sources import layout
from deskroute.sources.inputs import read_submissions, read_tasks
from deskroute.sources.storage import materialize, write_table

__all__ = [
    "category_top_terms",
    "description_tokens",
    "priority_class_weights",
    "priority_features",
    "stratified_folds",
    "stratified_split",
    "submission_tfidf",
    "task_tfidf",
    "term_counts",
    "term_vocabulary",
    "term_vocabulary_approx",
    "token_stems",
]

TOP_TERMS = 20


def load_labelled_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the preprocessed task texts and their labels, materialised for jobs that read them repeatedly."""
    return materialize(
        preprocess_tasks(read_tasks(spark, input_dir), "category", "priority")
    )


def description_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenize each description into unstemmed content words, preserving their order.

    Returns one row per cleaned task. ``raw_token_count`` includes short words and stop words, so it shows how much
    of the text is filtered out.
    """
    tasks = cleaned(read_tasks(spark, input_dir), "description").withColumn(
        "tokens", extract_content_words("description")
    )
    raw_token_count = size(tokenize_letters("description")).alias("raw_token_count")
    return tasks.select(
        "task_id", raw_token_count, size("tokens").alias("token_count"), "tokens"
    )


def token_stems(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map every distinct content word to its stem.

    Returns one row per word with its occurrence count. Useful for checking which words share a stem.
    """
    return build_stem_table(cleaned(read_tasks(spark, input_dir), "description"))


def term_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count all stemmed unigrams and bigrams.

    Returns one row per term with its occurrence count and document frequency, with no minimum frequency. Bigrams
    can span removed stop words and sentence boundaries.
    """
    stem_count = when(col("term").contains(" "), 2).otherwise(1)
    counts = count_terms(preprocess_tasks(read_tasks(spark, input_dir)))
    return counts.select(
        "term", stem_count.alias("stem_count"), "occurrences", "task_count"
    )


def term_vocabulary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the category vocabulary: the 3000 most frequent terms with their IDF.

    Terms are indexed in code-point order, which also breaks ties at the size limit. The IDF is smoothed and equals 1
    for a term that appears in every task.
    """
    folder = layout.resolve_output_folder(spark, output_dir, "term_vocabulary")
    table = build_vocabulary_table(
        preprocess_tasks(read_tasks(spark, input_dir)), CATEGORY_VOCAB_SIZE
    )
    return write_table(table, f"{folder}/{layout.VOCABULARY}")


def term_vocabulary_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the 3000 most frequent terms without counting the long tail of rare terms.

    Counts are never overestimated, and are underestimated by at most one per 500,000 term occurrences in the history.
    """
    return estimate_frequent_terms(
        preprocess_tasks(read_tasks(spark, input_dir)), CATEGORY_VOCAB_SIZE
    )


def task_tfidf(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF vectors, with one row per task and term.

    Terms outside the category vocabulary are dropped before normalisation, so a task may have no rows.
    """
    texts = materialize(preprocess_tasks(read_tasks(spark, input_dir)))
    return Vocabulary.fit(texts, CATEGORY_VOCAB_SIZE).term_weights(texts, "task_id")


def submission_tfidf(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the vocabulary from the task history, then compute TF-IDF vectors for submissions.

    Returns one row per submission and in-vocabulary term. The vocabulary is not refitted on submissions, so they do
    not affect each other.
    """
    vocabulary = Vocabulary.from_table(term_vocabulary(spark, input_dir, output_dir))
    return vocabulary.term_weights(
        with_clean_text(read_submissions(spark, input_dir, "description")),
        "submission_id",
    )


def priority_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the priority classifiers' non-zero features by name: term weights and a one-hot encoded category.

    Returns one row per task and feature. ``term:`` features are TF-IDF weights over a 2000-term vocabulary. The
    ``category:`` feature is 1, and is omitted if the category is invalid.
    """
    texts = load_labelled_texts(spark, input_dir)
    terms = Vocabulary.fit(texts, PRIORITY_VOCAB_SIZE).term_weights(texts, "task_id")
    terms = terms.select(
        "task_id",
        concat(lit("term:"), "term").alias("feature"),
        col("weight").alias("value"),
    )
    categorized = texts.filter(has_valid_label("category"))
    return terms.union(
        categorized.select("task_id", concat(lit("category:"), "category"), lit(1.0))
    )


def category_top_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 20 terms with the highest mean TF-IDF weight in each category.

    The mean covers all tasks in the category, including those without the term. Useful for interpreting the
    classifiers.
    """
    texts = load_labelled_texts(spark, input_dir)
    categorized = texts.filter(has_valid_label("category"))
    weights = Vocabulary.fit(texts, CATEGORY_VOCAB_SIZE).term_weights(
        categorized, "category"
    )
    totals = weights.groupBy("category", "term").agg(
        count("*").alias("task_count"), F.sum("weight").alias("total")
    )
    means = totals.join(categorized.groupBy("category").count(), "category")
    means = means.withColumn("mean_weight", col("total") / col("count"))
    rank_window = Window.partitionBy("category").orderBy(
        comparable("mean_weight").desc(), "term"
    )
    ranked = means.withColumn("term_rank", row_number().over(rank_window)).filter(
        col("term_rank") <= TOP_TERMS
    )
    return ranked.select("category", "term", "term_rank", "task_count", "mean_weight")


def priority_class_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode the priority labels and compute class weights to correct for class imbalance.

    Returns one row per observed level. Labels are encoded alphabetically, and count times weight is the same for
    every level.
    """
    return compute_class_weights(
        filter_tasks_with_content(read_tasks(spark, input_dir), "priority"), "priority"
    )


def stratified_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each classifier's 80/20 train/test split, stratified by label.

    There is one row per ``target`` (category or priority) and task with usable text and a valid target label. The
    split is pseudorandom but determined by the task IDs, and matches the one used by the training jobs.
    """
    tasks = materialize(
        filter_tasks_with_content(read_tasks(spark, input_dir), *VALID_LABELS)
    )

    def build_split(target: str) -> DataFrame:
        split = with_train_test_split(tasks, target)
        return split.select(
            lit(target).alias("target"), "task_id", col(target).alias("label"), "subset"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(build_split, target) for target in VALID_LABELS]
        ),
    )


def stratified_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign tasks to five cross-validation folds, stratified by priority.

    Returns one row per task that has usable text and a valid priority, with its ``fold`` from 0 to 4.
    """
    return with_fold(
        materialize(
            filter_tasks_with_content(read_tasks(spark, input_dir), "priority")
        ),
        "priority",
    )
