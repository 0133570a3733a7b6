"""A log-bilinear trigram model over word classes, trained by noise-contrastive estimation (NCE).

The two preceding classes are embedded, projected by one matrix per position and summed. A class's logit is the dot
product of that predicted vector with its target embedding, plus its bias (Mnih and Teh, 2012).
"""

from typing import NamedTuple

import numpy as np

_NOISE_SAMPLES = 32
_LEARNING_RATE = 0.02
_MIN_STEPS = 150
_MAX_BATCH_ROWS = 4096
_CLASS_BATCH_SIZE = 512
_POSITION_BATCH_SIZE = 2048
# Adam's decay rates for the first and second moment.
_MOMENTUM, _SMOOTHING = 0.9, 0.99


class Parameters(NamedTuple):
    """Context embeddings, the two stacked position matrices, target embeddings and class biases."""

    context: np.ndarray
    positions: np.ndarray
    target: np.ndarray
    bias: np.ndarray


def init_parameters(class_priors: np.ndarray, dimensions: int, seed: int) -> Parameters:
    """Initialise small random embeddings, with biases set so that initial predictions approximate the class priors."""
    rng = np.random.default_rng(seed)
    context, target = rng.normal(0, 0.05, (2, len(class_priors), dimensions))
    positions = np.vstack(
        [np.eye(dimensions), rng.normal(0, dimensions**-0.5, (dimensions, dimensions))]
    )
    return Parameters(
        *(
            param.astype(np.float32)
            for param in (context, positions, target, np.log(class_priors))
        )
    )


def _sum_by_class(
    classes: np.ndarray, rows: np.ndarray, like: np.ndarray
) -> np.ndarray:
    flat_indices = classes[:, None] * like.shape[1] + np.arange(like.shape[1])
    return np.bincount(flat_indices.ravel(), rows.ravel(), like.size).reshape(
        like.shape
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def contrastive_gradient(
    model: Parameters,
    trigrams: np.ndarray,
    weights: np.ndarray,
    noise: np.ndarray,
    noise_probs: np.ndarray,
) -> Parameters:
    """Compute the gradient of the weighted NCE loss for each trigram's last class against the ``noise`` classes.

    All rows share the noise classes, so scoring them takes one matrix product and needs no normaliser.
    """
    contexts = trigrams[:, :2]
    targets = trigrams[:, 2]
    embedded = model.context[contexts].reshape(len(trigrams), -1)
    predicted = embedded @ model.positions
    offset = model.bias - np.log(len(noise) * noise_probs).astype(model.bias.dtype)
    target_vectors = model.target[targets]
    noise_vectors = model.target[noise]
    target_error = weights * (
        _sigmoid(np.einsum("ij,ij->i", predicted, target_vectors) + offset[targets]) - 1
    )
    noise_error = weights[:, None] * _sigmoid(
        predicted @ noise_vectors.T + offset[noise]
    )

    prediction_grad = (
        target_error[:, None] * target_vectors + noise_error @ noise_vectors
    )
    context_grad = (prediction_grad @ model.positions.T).reshape(contexts.size, -1)
    scored_classes = np.concatenate([targets, noise])
    scored_grad = np.vstack(
        [target_error[:, None] * predicted, noise_error.T @ predicted]
    )
    return Parameters(
        _sum_by_class(contexts.ravel(), context_grad, model.context),
        embedded.T @ prediction_grad,
        _sum_by_class(scored_classes, scored_grad, model.target),
        np.bincount(
            scored_classes,
            np.concatenate([target_error, noise_error.sum(axis=0)]),
            len(model.bias),
        ),
    )


def train_epoch(
    model: Parameters,
    trigrams: np.ndarray,
    counts: np.ndarray,
    noise_probs: np.ndarray,
    weight_decay: float,
    rng: np.random.Generator,
) -> Parameters:
    """Run one epoch of Adam over the trigrams, with weight decay and a learning rate that decays linearly to zero."""
    weights = (counts / counts.mean()).astype(np.float32)
    indices = rng.permutation(len(counts))
    batches = np.array_split(
        indices, min(len(indices), max(_MIN_STEPS, len(indices) // _MAX_BATCH_ROWS))
    )
    model = Parameters(*(param.copy() for param in model))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step, batch in enumerate(batches, 1):
        # Stratified sampling preserves the noise distribution with much lower variance than independent draws.
        draws = (
            np.arange(_NOISE_SAMPLES) + rng.random(_NOISE_SAMPLES)
        ) / _NOISE_SAMPLES
        noise = np.searchsorted(np.cumsum(noise_probs)[:-1], draws)
        grads = contrastive_gradient(
            model, trigrams[batch], weights[batch] / len(batch), noise, noise_probs
        )
        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / len(batches))
            * (1 - _SMOOTHING**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for param, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            grad = grad.astype(np.float32) + (
                0 if param is model.bias else weight_decay * param
            )
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SMOOTHING) * (grad**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-4)
    return model


def _project_contexts(model: Parameters) -> list[np.ndarray]:
    """Project every context embedding for the far (two tokens back) and near (one token back) positions."""
    return [
        model.context.astype(float) @ position
        for position in np.split(model.positions, 2)
    ]


def _log_normalisers(model: Parameters) -> np.ndarray:
    """Compute the log of the softmax denominator for every context, indexed by its far and near class.

    A class's logit is a sum of one term per context position, so the denominators are a product of two
    matrices. These are computed in batches of classes, so only the result is held fully in memory.
    """
    far, near = _project_contexts(model)
    target = model.target.astype(float)
    num_classes = len(model.bias)
    batches = [
        slice(start, start + _CLASS_BATCH_SIZE)
        for start in range(0, num_classes, _CLASS_BATCH_SIZE)
    ]

    def stable_exp(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_max = logits.max(axis=1, keepdims=True)
        logits -= row_max
        return np.exp(logits, out=logits), row_max

    log_denominators = np.empty((num_classes, num_classes))
    for columns in batches:
        near_exp, near_max = stable_exp(near[columns] @ target.T + model.bias)
        for rows in batches:
            far_exp, far_max = stable_exp(far[rows] @ target.T)
            log_denominators[rows, columns] = (
                np.log(far_exp @ near_exp.T) + far_max + near_max.T
            )
    return log_denominators


class ClassScorer:
    """Computes exactly normalised class log-probabilities. Construction takes seconds, so reuse it across texts."""

    def __init__(self, model: Parameters):
        self._far, self._near = _project_contexts(model)
        self._target = model.target.astype(float)
        self._bias = model.bias
        self._normalisers = _log_normalisers(model)

    def log10_probability(
        self, far: np.ndarray, near: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each class in ``targets`` given its ``far`` and ``near`` context classes."""
        log_probs = self._bias[targets] - self._normalisers[far, near]
        for start in range(0, len(targets), _POSITION_BATCH_SIZE):
            batch = slice(start, start + _POSITION_BATCH_SIZE)
            predicted = self._far[far[batch]] + self._near[near[batch]]
            log_probs[batch] += np.einsum(
                "ij,ij->i", predicted, self._target[targets[batch]]
            )
        return log_probs / np.log(10)
