"""A small character-level CNN that classifies candidate strings as secrets or false positives."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from signalframe.llm.learning import Adam, fit_platt_scaling, sigmoid
from signalframe.llm.text import offsets

# Characters per input window for the left context, candidate and right context. Longer candidates span multiple windows.
BEFORE, _VALUE, AFTER = 32, 48, 16
_INPUT_WIDTH = BEFORE + _VALUE + AFTER

_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 32
_POOL = 16
_HIDDEN = 32
_EPOCHS, _BATCH = 6, 32


class Finding(NamedTuple):
    """A candidate secret and its surrounding context."""

    before: str
    value: str
    after: str


class SecretNetwork:
    """A character embedding followed by a 1D convolution, max pooling and two dense layers."""

    def __init__(self, rng: np.random.Generator):
        def init_dense(n_inputs: int, n_outputs: int) -> list[np.ndarray]:
            return [
                rng.normal(0, n_inputs**-0.5, (n_inputs, n_outputs)),
                np.zeros(n_outputs),
            ]

        # Give characters of the same class similar initial embeddings so that learning generalizes, e.g. across digits.
        characters = np.arange(128, dtype="<u4").view("<U1")
        embedding = rng.normal(0, 0.3, (len(characters), _EMBEDDING))
        for dim, predicate in enumerate(
            [
                np.strings.isdigit,
                np.strings.isupper,
                np.strings.islower,
                np.strings.isspace,
            ]
        ):
            embedding[:, dim] = 1.5 * predicate(characters)
        layers = (
            init_dense(_KERNEL * _EMBEDDING, _FILTERS)
            + init_dense(_INPUT_WIDTH // _POOL * _FILTERS, _HIDDEN)
            + init_dense(_HIDDEN, 1)
        )
        self.parameters = [
            parameter.astype(np.float32) for parameter in [embedding, *layers]
        ]

    def margins(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return each finding's mean logit across its windows."""
        windows, counts = encode(findings)
        logits = [
            self.forward(windows[start : start + _BATCH])[-1]
            for start in range(0, len(windows), _BATCH)
        ]
        return (
            np.add.reduceat(np.concatenate([[], *logits]), offsets(counts)[:-1])
            / counts
        )

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return each layer's activations, ending with the logits for the secret class."""
        (
            embedding,
            kernel,
            kernel_bias,
            hidden_weights,
            hidden_bias,
            output_weights,
            output_bias,
        ) = self.parameters
        padded = np.pad(windows, [(0, 0), (_KERNEL // 2, _KERNEL // 2)])
        ngrams = np.lib.stride_tricks.sliding_window_view(padded, _KERNEL, axis=1)
        patches = embedding.take(ngrams, axis=0).reshape(len(windows), _INPUT_WIDTH, -1)
        conv_output = (patches @ kernel).reshape(len(windows), -1, _POOL, _FILTERS)
        pooled = np.maximum(conv_output.max(axis=2) + kernel_bias, 0).reshape(
            len(windows), -1
        )
        hidden = np.maximum(pooled @ hidden_weights + hidden_bias, 0)
        return (
            ngrams,
            patches,
            conv_output,
            pooled,
            hidden,
            (hidden @ output_weights + output_bias)[:, 0],
        )

    def gradients(self, windows: np.ndarray, is_secret: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean logistic loss with respect to each parameter."""
        embedding, kernel, _, hidden_weights, _, output_weights, _ = self.parameters
        ngrams, patches, conv_output, pooled, hidden, logits = self.forward(windows)
        grad_output = ((sigmoid(logits) - is_secret) / len(windows))[:, None]
        grad_hidden = (grad_output @ output_weights.T) * (hidden > 0)
        grad_pooled = ((grad_hidden @ hidden_weights.T) * (pooled > 0)).reshape(
            len(windows), -1, 1, _FILTERS
        )
        grad_conv = np.zeros_like(conv_output)
        np.put_along_axis(
            grad_conv, conv_output.argmax(axis=2, keepdims=True), grad_pooled, axis=2
        )
        grad_conv = grad_conv.reshape(len(windows), _INPUT_WIDTH, _FILTERS)
        flat_indices = ngrams[..., None].astype(np.int64) * _EMBEDDING + np.arange(
            _EMBEDDING
        )
        grad_embedding = np.bincount(
            flat_indices.ravel(), (grad_conv @ kernel.T).ravel(), embedding.size
        )
        return [
            grad_embedding.reshape(embedding.shape),
            (patches.mT @ grad_conv).sum(axis=0),
            grad_pooled.sum(axis=(0, 1, 2)),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_output,
            grad_output.sum(axis=0),
        ]


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its Platt scaling parameters and the probability threshold for reporting a finding."""

    network: SecretNetwork
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        return sigmoid(self.slope * self.network.margins(findings) + self.intercept)


def train(
    examples: Sequence[tuple[Finding, bool]], min_recall: float, seed: int = 0
) -> SecretModel:
    """Train on 75% of the labelled findings and calibrate on the remaining holdout set.

    The decision threshold is 0.5, lowered if necessary to reach ``min_recall`` on the holdout set.
    """
    rng = np.random.default_rng(seed)
    findings, labels = zip(
        *(examples[index] for index in rng.permutation(len(examples))), strict=True
    )
    is_secret = np.array(labels, bool)
    n_holdout = len(examples) // 4
    if len(set(labels[:n_holdout])) < 2:
        raise ValueError(
            "too few labelled findings: calibration needs both secrets and harmless strings"
        )

    network = SecretNetwork(rng)
    optimizer = Adam(network.parameters)
    windows, counts = encode(findings[n_holdout:])
    targets = is_secret[n_holdout:].repeat(counts)
    order = np.concatenate([rng.permutation(len(windows)) for _ in range(_EPOCHS)])
    for start in range(0, len(order), _BATCH):
        rows = order[start : start + _BATCH]
        optimizer.step(
            network.gradients(windows[rows], targets[rows]),
            rate=0.008 * (1 - start / len(order)),
        )

    margins = network.margins(findings[:n_holdout])
    slope, intercept = fit_platt_scaling(margins, is_secret[:n_holdout]).tolist()
    secret_probs = np.sort(sigmoid(slope * margins + intercept)[is_secret[:n_holdout]])
    return SecretModel(
        network,
        slope,
        intercept,
        min(0.5, float(secret_probs[int((1 - min_recall) * len(secret_probs))])),
    )


def encode(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return the ASCII-encoded input windows and the window count per finding. Non-ASCII characters become ``?``."""
    window_starts = [
        range(0, max(len(finding.value), 1), _VALUE) for finding in findings
    ]
    windows = "".join(
        before[-BEFORE:].rjust(BEFORE)
        + value[start : start + _VALUE].ljust(_VALUE, "\0")
        + after[:AFTER].ljust(AFTER)
        for (before, value, after), starts in zip(findings, window_starts, strict=True)
        for start in starts
    )
    codes = np.frombuffer(windows.encode("ascii", "replace"), np.uint8)
    return codes.reshape(-1, _INPUT_WIDTH), np.array(
        [*map(len, window_starts)], np.int64
    )
