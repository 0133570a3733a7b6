"""Term extraction and TF-IDF in NumPy for batches of cleaned text, building each distinct term string only once."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import to_arrow_type

from deskroute.session import pickle_module_by_value

pickle_module_by_value(__name__)

_VECTOR_FIELDS = list(to_arrow_type(VectorUDT.sqlType()))


def term_uses(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, plus the row index and term index of every unigram and bigram occurrence."""
    tokens = pc.split_pattern(texts.cast(pa.string()).fill_null(""), " ")
    encoded = tokens.flatten().dictionary_encode()
    stems = encoded.dictionary
    codes = encoded.indices.to_numpy().astype(np.int64)
    is_term = (pc.utf8_length(stems).to_numpy() > 1)[codes]
    rows = np.repeat(np.arange(len(texts)), tokens.value_lengths())[is_term]
    codes = codes[is_term]
    bigram_starts = np.flatnonzero(rows[:-1] == rows[1:])
    bigrams = pa.array(
        codes[bigram_starts] * len(stems) + codes[bigram_starts + 1]
    ).dictionary_encode()
    bigram_stems = map(stems.take, np.divmod(bigrams.dictionary.to_numpy(), len(stems)))
    terms = pa.concat_arrays([stems, pc.binary_join_element_wise(*bigram_stems, " ")])
    return (
        terms,
        np.append(rows, rows[bigram_starts]),
        np.append(codes, len(stems) + bigrams.indices.to_numpy()),
    )


def compute_tfidf_entries(
    texts: pa.Array, terms: Sequence[str], idf: Sequence[float]
) -> tuple[np.ndarray, ...]:
    """Return L2-normalised TF-IDF vectors in COO format (rows, indices, values), sorted by row and then index."""
    batch_terms, rows, codes = term_uses(texts)
    indices = (
        pc.index_in(batch_terms, pa.array(terms, pa.string()))
        .fill_null(-1)
        .to_numpy()[codes]
    )
    flat_indices, counts = np.unique(
        (rows * len(terms) + indices)[indices >= 0], return_counts=True
    )
    rows, indices = np.divmod(flat_indices, len(terms))
    values = counts * np.array(idf)[indices]
    return rows, indices, values / np.sqrt(np.bincount(rows, values * values))[rows]


def _build_sparse_vectors(
    offsets: np.ndarray, indices: np.ndarray, values: np.ndarray, num_features: int
) -> pa.Array:
    num_rows = len(offsets) - 1
    vector_types = pa.array(np.zeros(num_rows, np.int8))
    sizes = pa.array(np.full(num_rows, num_features))
    arrays = (
        vector_types,
        sizes,
        pa.ListArray.from_arrays(offsets, indices),
        pa.ListArray.from_arrays(offsets, values),
    )
    typed_arrays = [
        array.cast(field.type)
        for array, field in zip(arrays, _VECTOR_FIELDS, strict=True)
    ]
    return pa.StructArray.from_arrays(typed_arrays, fields=_VECTOR_FIELDS)


def tfidf_vector(
    text_col: str,
    terms: Sequence[str],
    idf: Sequence[float],
    num_features: int,
    one_hot_index: Column | None = None,
) -> Column:
    """Encode ``text_col`` as a sparse MLlib vector using ``compute_tfidf_entries``.

    A non-null ``one_hot_index`` sets one extra feature to 1. It must be greater than all term indices.
    """

    @arrow_udf(VectorUDT())
    def vectorize(texts: pa.Array, one_hot_indices: pa.Array) -> pa.Array:
        rows, indices, values = compute_tfidf_entries(texts, terms, idf)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        has_one_hot = one_hot_indices.is_valid().to_numpy(zero_copy_only=False)
        ends = offsets[1:][has_one_hot]
        indices = np.insert(indices, ends, one_hot_indices.drop_null().to_numpy())
        values = np.insert(values, ends, 1)
        return _build_sparse_vectors(
            offsets + np.append(0, np.cumsum(has_one_hot)),
            indices,
            values,
            num_features,
        )

    return vectorize(text_col, lit(one_hot_index).cast("int"))


def linear_scores(
    text_col: str,
    terms: Sequence[str],
    idf: Sequence[float],
    weights: Sequence[Sequence[float]],
    intercepts: Sequence[float],
) -> Column:
    """Return an array with one score per weight row: its dot product with the TF-IDF vector plus its intercept."""
    weight_matrix = np.array(weights)

    @arrow_udf("array<double>")
    def compute_scores(texts: pa.Array) -> pa.Array:
        rows, indices, values = compute_tfidf_entries(texts, terms, idf)
        scores = np.tile(intercepts, (len(texts), 1))
        for class_index, coefficients in enumerate(weight_matrix):
            scores[:, class_index] += np.bincount(
                rows, coefficients[indices] * values, len(texts)
            )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(weight_matrix), scores.ravel()
        )

    return compute_scores(text_col)
