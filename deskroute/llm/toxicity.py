"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on normalized text.

The score is the sigmoid of a bias plus the summed match weights. The sum is divided by the square root of the text
length, so an isolated match in a long text contributes little while sustained toxicity still scores high.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    log,
    substring,
    when,
    xxhash64,
)

from deskroute.llm.batches import iter_text_chunks
from deskroute.llm.corpus import (
    sample_labelled_documents,
    set_default_arrow_batch_size,
    text_or_empty,
    select_texts,
)
from deskroute.llm.folding import I_OR_L, TextNormalizer, standard_folding, strip_accent

TOXICITY_THRESHOLD = 0.3
MAX_LABELLED_ROWS = 20_000
MAX_TERMS = 4000
STEM_WILDCARD = "*"

# Allowlist of benign phrases containing words that are often insults.
ALLOWED_PHRASES = (
    "cheese cracker",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "garbage collect*",
    "guinea pig*",
    "idiot proof",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can",
    "trash cans",
)

# Length normalization has little effect on texts well below this word count.
_SHORT_TEXT_WORDS = 200

# A candidate word or stem needs a minimum count in toxic examples and a minimum lift over its rate in clean ones.
_STEM_LENGTHS = range(4, 9)
_MIN_TOXIC_OCCURRENCES = 3
_MIN_LIFT = 5

_L1_PENALTY = 0.5
_FIT_STEPS = 1500


@dataclass(frozen=True)
class Lexicon:
    """Term weights in log-odds, a bias (the log-odds of a text with no matches), and allowlisted phrases.

    Each term or exception is a word or phrase. A trailing ``STEM_WILDCARD`` makes its last word a prefix match.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = ALLOWED_PHRASES


class TermMatcher:
    """Matches all terms and allowlisted phrases with a single Aho-Corasick automaton."""

    def __init__(
        self,
        terms: Sequence[str],
        exceptions: Sequence[str],
        normalizer: TextNormalizer,
    ):
        self._folding = normalizer
        self._automaton = ahocorasick.Automaton()
        for term_id, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            pattern = normalizer.fold(term)
            if pattern.strip():
                pattern = pattern[:-1] if term.endswith(STEM_WILDCARD) else pattern
                match_key = normalizer.outline(pattern)
                self._automaton.add_word(
                    match_key, [*self._automaton.get(match_key, []), (term_id, pattern)]
                )
        self._automaton.make_automaton()

    def evidence(self, text: str) -> dict[int, float]:
        """Return length-normalized match counts by term index, excluding matches inside allowlisted phrases."""
        if not len(self._automaton):
            return {}
        normalized = self._folding.fold(text)
        matches, allowed_spans = [], []
        for last, entries in self._automaton.iter(self._folding.outline(normalized)):
            for term_id, pattern in entries:
                first = last + 1 - len(pattern)
                if _matches_term(normalized[first : last + 1], pattern):
                    (allowed_spans if term_id is None else matches).append(
                        (first, last, term_id)
                    )
        allowed_spans.sort(key=lambda span: span[0])
        starts = [first for first, _, _ in allowed_spans]
        max_ends = list(
            accumulate((last for _, last, _ in allowed_spans), max, initial=-1)
        )
        counts = Counter(
            term_id
            for first, last, term_id in matches
            if max_ends[bisect_right(starts, first)] < last
        )
        length_norm = math.sqrt(1 + (normalized.count(" ") - 1) / _SHORT_TEXT_WORDS)
        return {term_id: count / length_norm for term_id, count in counts.items()}


def _matches_term(candidate: str, term: str) -> bool:
    """Verify an automaton match against the term. Extra accents are allowed, but the term's own accents are required."""
    return candidate == term or all(
        char in (expected, I_OR_L) or strip_accent(char) == expected
        for char, expected in zip(candidate, term)
    )


def _select_candidate_terms(
    sample: DataFrame, normalizer: TextNormalizer, toxic_odds: float, max_terms: int
) -> list[str]:
    """Return the words and stems most overrepresented in toxic examples."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 4 << 20):
            distinct_words = [
                list(set(normalizer.fold(text).split()))
                for text in chunk["text"].to_pylist()
            ]
            words = pa.array(distinct_words, pa.list_(pa.string()))
            labels = chunk["label"].cast(pa.int64()).take(pc.list_parent_indices(words))
            by_word = pa.table({"word": words.flatten(), "toxic": labels}).group_by(
                "word", use_threads=False
            )
            counts = by_word.aggregate([("toxic", "sum"), ("toxic", "count")])
            yield from counts.rename_columns(["word", "toxic", "uses"]).to_batches()

    totals = [F.sum(name).alias(name) for name in ("toxic", "uses")]
    word_counts = (
        sample.mapInArrow(count_words, "word string, toxic long, uses long")
        .groupBy("word")
        .agg(*totals)
    )
    stems = (
        when(
            F.length("word") > length,
            concat(substring("word", 1, length), lit(STEM_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    )
    term_counts = (
        word_counts.withColumn("term", explode(array("word", *stems)))
        .dropna()
        .groupBy("term")
        .agg(*totals)
    )
    n_toxic = col("toxic")
    lift = n_toxic / (col("uses") - n_toxic + 0.5) / toxic_odds
    candidates = term_counts.filter(
        (n_toxic >= _MIN_TOXIC_OCCURRENCES) & (lift >= _MIN_LIFT)
    )
    return [
        row.term
        for row in candidates.orderBy(desc(n_toxic * log(lift)), "term")
        .limit(max_terms)
        .collect()
    ]


def _fit_weights(examples: pa.Table, n_terms: int) -> np.ndarray:
    """Fit logistic regression by accelerated projected gradient descent and return the term weights, then the bias.

    Weights are non-negative and L1-regularized, so a term that merely co-occurs with toxic terms gets zero weight.
    """
    n_rows = examples.num_rows
    row_ids = np.append(
        pc.list_parent_indices(examples["terms"]).to_numpy(), np.arange(n_rows)
    )
    term_ids = np.append(
        pc.list_flatten(examples["terms"]).to_numpy(), np.full(n_rows, n_terms)
    )
    values = np.append(pc.list_flatten(examples["values"]).to_numpy(), np.ones(n_rows))
    labels = examples["label"].to_numpy().astype(float)
    # Row sums of the Hessian's upper bound give a safe step size for each weight.
    step_sizes = 4 / np.maximum(
        np.bincount(term_ids, values * np.bincount(row_ids, values)[row_ids]), 1e-9
    )
    penalty = np.append(np.full(n_terms, _L1_PENALTY), 0)
    lower_bound = np.append(np.zeros(n_terms), -np.inf)
    weights = lookahead = np.zeros(n_terms + 1)
    for iteration in range(_FIT_STEPS):
        error = _sigmoid(np.bincount(row_ids, values * lookahead[term_ids])) - labels
        updated = np.maximum(
            lookahead
            - step_sizes * (np.bincount(term_ids, values * error[row_ids]) + penalty),
            lower_bound,
        )
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = ALLOWED_PHRASES,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn terms and weights from ``labels.toxic`` on a sample of at most ``max_labelled_rows`` documents.

    ``max_terms`` limits the model size. Null labels are ignored. If the sample lacks either class, the lexicon is
    empty and flags nothing.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", max_labelled_rows)
    normalizer = standard_folding()
    n_toxic, n_clean = sample.agg(count_if("label"), count_if(~col("label"))).first()
    if not n_toxic or not n_clean:
        return Lexicon({}, exceptions=exceptions)
    terms = _select_candidate_terms(sample, normalizer, n_toxic / n_clean, max_terms)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms, exceptions, normalizer)
        for chunk in iter_text_chunks(batches):
            doc_features = [
                matcher.evidence(text) for text in chunk["text"].to_pylist()
            ]
            term_ids = pa.array(
                [list(features) for features in doc_features], pa.list_(pa.int32())
            )
            values = pa.array(
                [list(features.values()) for features in doc_features],
                pa.list_(pa.float32()),
            )
            yield chunk.drop_columns("text").append_column(
                "terms", term_ids
            ).append_column("values", values)

    keyed = sample.select(xxhash64("text").alias("key"), "label", "text")
    examples = keyed.mapInArrow(
        extract_features,
        "key long, label boolean, terms array<int>, values array<float>",
    ).toArrow()
    *weights, bias = _fit_weights(
        examples.sort_by([("key", "ascending"), ("label", "ascending")]), len(terms)
    ).tolist()
    return Lexicon(
        {
            term: weight
            for term, weight in zip(terms, weights, strict=True)
            if weight > 0
        },
        bias,
        exceptions,
    )


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Return a toxicity score from 0 to 1 for ``text``, which must not be null."""
    normalizer = standard_folding()
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    bias = lexicon.bias
    exceptions = lexicon.exceptions

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms, exceptions, normalizer)
        for texts in batches:
            doc_features = (matcher.evidence(text.as_py()) for text in texts)
            totals = [
                sum(weights[term_id] * value for term_id, value in features.items())
                for features in doc_features
            ]
            yield pa.array(_sigmoid(bias + np.array(totals, float)))

    return score(text)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0) for each row.

    Null and empty texts score the same as texts with no matches; long texts are scanned in full. Overlapping matches
    all count. Duplicate rows and rows with null ids are preserved. Empty input returns no rows. Other columns are
    ignored. No shuffle is required.
    """
    scored = select_texts(docs).select(
        "doc_id", toxicity_score(col("text"), lexicon).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` classifies as toxic, leaving the remaining rows unchanged."""
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.filter(toxicity_score(text_or_empty(docs), lexicon) < threshold)
