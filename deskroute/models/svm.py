"""One-vs-rest linear support vector machines with squared hinge loss.

MLlib supports only the standard hinge loss, which is non-smooth and makes its solver stall well above the optimum
on repetitive text. It also scans the training data hundreds of times per category. This implementation computes
the loss and gradient for all categories in one Spark aggregation and converges in a few dozen passes. Only the
weights are sent to the executors, and their size is fixed by the vocabulary.
"""

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from deskroute.functions.vectors import compute_tfidf_entries
from deskroute.labels import has_valid_label, label_index
from deskroute.models.category import CategoryModel
from deskroute.models.training import NoTrainingTasksError, compute_partition_count
from deskroute.models.vocabulary import Vocabulary
from deskroute.operators.profiling import value_counts
from deskroute.session import set_default_arrow_batch_size, pickle_module_by_value
from deskroute.sources.storage import checkpoint_df, persisted

pickle_module_by_value(__name__)

LOSS = "squared_hinge"
COST = 1.0
MAX_ITERATIONS = 5000

# Training converges when every category's relative objective change over _PATIENCE iterations is within _TOLERANCE.
_PATIENCE, _TOLERANCE = 5, 0.003
_REMEMBERED_STEPS = 20
_ROWS_PER_PARTITION = (10_000, 500_000)
_MOST_SUMS_COLLECTED = 64

# Sparse block layout: term index and TF-IDF value per entry, then entry count, label and sample weight per row.
_BLOCK = {
    "terms": np.int32,
    "values": np.float64,
    "sizes": np.int32,
    "label": np.int8,
    "copies": np.float64,
}
# Small enough for a block to stay in the CPU cache while it is processed for every category.
_ROWS_PER_BLOCK = 1_000

# Maps hyperplanes (one row per category: term weights, then the intercept) to objective values and the gradient.
Objective = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], terms: list[str], idf: list[float]
) -> Iterator[pa.RecordBatch]:
    """Pack each block of sparse vectors into one row, so a pass transfers a few byte arrays with no conversion."""
    for batch in batches:
        row_indices, term_indices, values = compute_tfidf_entries(
            batch["clean_text"], terms, idf
        )
        row_arrays = (
            np.bincount(row_indices, minlength=len(batch)),
            batch["label"].to_numpy(),
            batch["copies"].to_numpy(),
        )
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            rows = slice(start, start + _ROWS_PER_BLOCK)
            entries = slice(*np.searchsorted(row_indices, [rows.start, rows.stop]))
            arrays = zip(
                _BLOCK,
                (
                    term_indices[entries],
                    values[entries],
                    *(array[rows] for array in row_arrays),
                ),
                strict=True,
            )
            yield pa.record_batch(
                {name: [array.astype(_BLOCK[name]).tobytes()] for name, array in arrays}
            )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each block as zero-copy NumPy views of its Arrow batch."""
    for batch in batches:
        for row in range(len(batch)):
            yield {
                name: np.frombuffer(batch[name][row].as_buffer(), dtype)
                for name, dtype in _BLOCK.items()
            }


def _compute_loss_and_gradient(
    block: dict[str, np.ndarray], planes: np.ndarray
) -> np.ndarray:
    """Return one row per hyperplane containing the loss gradient, with the loss appended as the last column."""
    terms = block["terms"].astype(np.intp)
    row_nnz = block["sizes"].astype(np.intp)
    values = block["values"].copy()
    nonempty_rows = np.flatnonzero(row_nnz)
    row_offsets = (np.cumsum(row_nnz) - row_nnz)[nonempty_rows]
    scores = np.repeat(planes[:, -1:], len(row_nnz), axis=1)
    scores[:, nonempty_rows] += [
        np.add.reduceat(plane[terms] * values, row_offsets) for plane in planes
    ]
    targets = np.where(block["label"] == np.arange(len(planes))[:, None], 1, -1)
    hinge_loss = (1 - targets * scores).clip(min=0)
    score_grads = -2 * targets * hinge_loss * block["copies"]
    weight_grads = [
        np.bincount(terms, np.repeat(grad, row_nnz) * values, planes.shape[1] - 1)
        for grad in score_grads
    ]
    return np.column_stack(
        [
            weight_grads,
            score_grads.sum(axis=1),
            (np.square(hinge_loss) * block["copies"]).sum(axis=1),
        ]
    )


def _squared_norms(block: dict[str, np.ndarray], term_count: int) -> np.ndarray:
    sample_weights = np.repeat(block["copies"], block["sizes"])
    return np.bincount(
        block["terms"], sample_weights * np.square(block["values"]), term_count
    )


def _sum_over(
    blocks: DataFrame, partitions: int, shape: tuple[int, ...], of_block: Callable
) -> np.ndarray:
    """Apply ``of_block`` to every block and sum the results in one pass.

    With many partitions, partial sums are first merged in groups to limit how many are collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "sums": [
                    sum(
                        map(of_block, _unpack_blocks(batches)), np.zeros(shape)
                    ).tobytes()
                ]
            }
        )

    def merge_sums(partial_sums: pa.Table) -> pa.Table:
        return pa.table(
            {
                "sums": [
                    sum(
                        map(np.frombuffer, sorted(partial_sums["sums"].to_pylist()))
                    ).tobytes()
                ]
            }
        )

    partial_sums = blocks.mapInArrow(sum_partition, "sums binary")
    if partitions > _MOST_SUMS_COLLECTED:
        partial_sums = partial_sums.withColumn(
            "group", spark_partition_id() % _MOST_SUMS_COLLECTED
        )
        partial_sums = partial_sums.groupBy("group").applyInArrow(
            merge_sums, "sums binary"
        )
    return sum(np.frombuffer(row.sums) for row in partial_sums.collect()).reshape(shape)


def _evaluate_objective(
    sum_over: Callable, cost: float, planes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-category objective values and the gradient. The intercept is not regularised."""
    sums = cost * sum_over(
        (len(planes), planes.shape[1] + 1),
        partial(_compute_loss_and_gradient, planes=planes),
    )
    weights = np.pad(planes[:, :-1], [(0, 0), (0, 1)])
    return np.square(weights).sum(axis=1) / 2 + sums[:, -1], weights + sums[:, :-1]


def _compute_lbfgs_step(
    gradient: np.ndarray, hessian_diag: np.ndarray, history: deque
) -> np.ndarray:
    """Compute the L-BFGS step (Nocedal, 1980) from a history of (step, gradient change) pairs."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    direction /= hessian_diag
    if history:
        step, grad_delta = history[-1]
        direction *= np.vdot(step, grad_delta) / np.vdot(
            grad_delta, grad_delta / hessian_diag
        )
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - np.vdot(grad_delta, direction) / np.vdot(step, grad_delta)
        )
    return direction


def _minimize(
    evaluate: Objective, planes: np.ndarray, hessian_diag: np.ndarray
) -> np.ndarray:
    objectives, gradient = evaluate(planes)
    history = deque(maxlen=_REMEMBERED_STEPS)
    recent_objectives = deque([np.inf], maxlen=_PATIENCE)
    for _ in range(MAX_ITERATIONS):
        recent_objectives.append(objectives)
        step = _compute_lbfgs_step(gradient, hessian_diag, history)
        while (trial := evaluate(planes + step))[
            0
        ].sum() > objectives.sum() and not np.allclose(step, 0):
            step /= 2
        history.append((step, trial[1] - gradient))
        planes, (objectives, gradient) = planes + step, trial
        if np.vdot(*history[-1]) <= 0 or np.allclose(
            recent_objectives[0], objectives, rtol=_TOLERANCE
        ):
            break
    return planes


def fit_svm(
    tasks: DataFrame, vocabulary: Vocabulary, cost: float = COST
) -> CategoryModel:
    """Fit one linear SVM per category by minimising ``||w||^2 / 2`` plus ``cost`` times the squared hinge loss."""
    labelled = tasks.filter(has_valid_label("category"))
    class_counts = dict(sorted(value_counts(labelled, "category").collect()))
    if not class_counts:
        raise NoTrainingTasksError("category")
    task_count = sum(class_counts.values())
    term_count = len(vocabulary.terms)
    planes = np.zeros((len(class_counts), term_count + 1))
    planes[:, -1] = [2 * count / task_count - 1 for count in class_counts.values()]
    # Deduplicate (text, label) pairs into weighted rows. Fixed partitioning and ordering keep the sums reproducible.
    label = label_index("category", class_counts).alias("label")
    texts = labelled.groupBy("clean_text", label).agg(F.count("*").alias("copies"))
    partitions = compute_partition_count(task_count, _ROWS_PER_PARTITION)
    texts = texts.repartition(partitions, "clean_text").sortWithinPartitions(
        "clean_text", "label"
    )
    pack = partial(_pack_blocks, terms=vocabulary.terms, idf=vocabulary.idf)
    set_default_arrow_batch_size(tasks.sparkSession)
    with persisted(
        checkpoint_df(
            texts.mapInArrow(pack, ", ".join(f"{name} binary" for name in _BLOCK))
        )
    ) as blocks:
        sum_over = partial(_sum_over, blocks, partitions)
        squared_norms = sum_over(
            (term_count,), partial(_squared_norms, term_count=term_count)
        )
        hessian_diag = np.append(1 + 2 * cost * squared_norms, 2 * cost * task_count)
        planes = _minimize(
            partial(_evaluate_objective, sum_over, cost), planes, hessian_diag
        )
    return CategoryModel(
        "svm",
        vocabulary,
        list(class_counts),
        planes[:, :-1].tolist(),
        planes[:, -1].tolist(),
    )
