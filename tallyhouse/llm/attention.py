"""A small causal self-attention network in NumPy, with its gradients and optimiser.

Texts are split into blocks of ``STRIDE`` tokens. An attention window is a block plus the previous one, so
windows overlap by half: every token is predicted once, in its own block, from up to ``2 * STRIDE`` earlier
tokens. Position is encoded as a learned relative bias, so a token has the same key in both of its windows
and the windows can be views of one array. With a single head, the query and key projections fuse into one matrix.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import gcd, log, prod

import numpy as np
from numpy.lib.stride_tricks import as_strided

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges

STRIDE = 16
EMBEDDING_DIM = 16
NUM_INPUTS = 1024
NUM_OUTPUTS = 32

_BLOCKS_PER_STEP = 256
# Matrix products of up to this many blocks are small enough for BLAS to compute without repacking.
_BLOCKS_PER_PANEL = 32
_LOG2_E = 1 / log(2)
_MAX_LOGIT = 30 * _LOG2_E
_LAYER_SHAPES = {
    "embedding": (NUM_INPUTS, EMBEDDING_DIM),
    "query_key": (EMBEDDING_DIM, EMBEDDING_DIM),
    "distance_bias": (2 * STRIDE,),
    "value": (EMBEDDING_DIM, EMBEDDING_DIM),
    "output": (NUM_OUTPUTS, EMBEDDING_DIM),
    "output_bias": (NUM_OUTPUTS, 1),
}
# Query position minus key position within a window. A negative distance means the key is a future token.
_DISTANCE = STRIDE + np.arange(STRIDE)[:, None] - np.arange(2 * STRIDE)
_CAUSAL_MASK = _DISTANCE >= 0
_ONES = np.ones(2 * STRIDE, np.float32)
_EMBEDDING_PAIR_INDICES = np.arange(NUM_INPUTS * EMBEDDING_DIM // 2).reshape(
    NUM_INPUTS, -1
)


@dataclass(frozen=True)
class Blocks:
    """Texts padded to whole blocks. ``inputs`` has one extra leading block, the context of the first window."""

    inputs: np.ndarray
    targets: np.ndarray
    is_token: np.ndarray
    opens_text: np.ndarray

    @classmethod
    def of(
        cls, inputs: np.ndarray, targets: np.ndarray, offsets: np.ndarray
    ) -> "Blocks":
        """Build padded blocks from the input and target at each position. Every text must have at least one token."""
        lengths = np.diff(offsets)
        block_offsets = lengths_to_offsets(-(-lengths // STRIDE))
        n_blocks = block_offsets[-1]
        positions = concat_ranges(block_offsets[:-1] * STRIDE, lengths)
        blocks = cls(
            np.zeros((n_blocks + 1, STRIDE), np.intp),
            np.zeros((n_blocks, STRIDE), np.intp),
            np.zeros((n_blocks, STRIDE), bool),
            np.zeros(n_blocks, bool),
        )
        blocks.inputs[1:].ravel()[positions] = inputs
        blocks.targets.ravel()[positions] = targets
        blocks.is_token.ravel()[positions] = True
        blocks.opens_text[block_offsets[:-1]] = True
        return blocks

    def steps(self) -> Iterator["Blocks"]:
        """Yield mini-batches of consecutive blocks that fit in the CPU cache."""
        for start in range(0, len(self.targets), _BLOCKS_PER_STEP):
            rows = slice(start, start + _BLOCKS_PER_STEP)
            yield Blocks(
                self.inputs[start : rows.stop + 1],
                self.targets[rows],
                self.is_token[rows],
                self.opens_text[rows],
            )


def initial_weights(output_priors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return a flat vector of small random weights, with biases set to predict approximately ``output_priors``."""
    size = sum(map(prod, _LAYER_SHAPES.values()))
    weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
    layers = _layer_views(weights)
    layers["output_bias"][:, 0] = np.log(output_priors)
    layers["distance_bias"][:] = -np.log1p(np.arange(2 * STRIDE))
    return weights


def log_probabilities(weights: np.ndarray, blocks: Blocks) -> np.ndarray:
    """Return the natural log probability of each token's target, in input order."""
    layers = _layer_views(weights)
    return np.concatenate(
        [_forward(layers, batch).log_probabilities() for batch in blocks.steps()]
    )


def gradient(weights: np.ndarray, blocks: Blocks) -> np.ndarray:
    """Compute the gradient of the mean negative log-likelihood per token."""
    return _forward(_layer_views(weights), blocks).gradient() / int(
        np.count_nonzero(blocks.is_token)
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a copy of the given weights."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self.weights = weights.copy()
        self._rate, self._steps = learning_rate, 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def learn(self, blocks: Blocks) -> None:
        """Train for one epoch over the blocks."""
        for batch in blocks.steps():
            # The epsilon keeps the moments of unused embeddings from decaying into slow subnormal numbers.
            grad = gradient(self.weights, batch) + 1e-15
            self._steps += 1
            self._mean += 0.1 * (grad - self._mean)
            self._square += 0.01 * (grad * grad - self._square)
            step_size = (
                self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
            )
            self.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)


def _layer_views(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Return views of the flat weight vector, keyed by layer name."""
    layers, start = {}, 0
    for name, shape in _LAYER_SHAPES.items():
        layers[name] = weights[start : start + prod(shape)].reshape(shape)
        start += prod(shape)
    return layers


def _forward(layers: dict[str, np.ndarray], blocks: Blocks) -> "_Pass":
    """Run a forward pass, retrying with clipped logits in the rare case of float32 overflow or underflow."""
    try:
        with np.errstate(all="raise"):
            return _Pass(layers, blocks, lambda logits: np.exp2(logits, out=logits))
    except FloatingPointError:
        return _Pass(
            layers, blocks, lambda logits: np.exp2(logits.clip(-_MAX_LOGIT, _MAX_LOGIT))
        )


def _reshape_to_panels(blocks: np.ndarray) -> np.ndarray:
    return blocks.reshape(
        -1, gcd(len(blocks), _BLOCKS_PER_PANEL) * STRIDE, blocks.shape[2]
    )


def _project(blocks: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply each token's vector by ``matrix``."""
    return (_reshape_to_panels(blocks) @ np.ascontiguousarray(matrix)).reshape(
        len(blocks), STRIDE, -1
    )


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the per-token outer products of ``left`` and ``right``."""
    return (_reshape_to_panels(left).mT @ _reshape_to_panels(right)).sum(axis=0)


def _weighted_sums(blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the dot product of each token's vector with ``weights``."""
    return (blocks.reshape(-1, len(weights)) @ weights).reshape(-1, STRIDE, 1)


def _sum_embedding_gradients(inputs: np.ndarray, grads: np.ndarray) -> np.ndarray:
    """Sum the gradients per embedding row, viewing them as complex numbers to scatter-add two at a time."""
    pairs = grads.view(np.result_type(grads, np.complex64))
    sums = np.zeros(_EMBEDDING_PAIR_INDICES.size, pairs.dtype)
    np.add.at(sums, _EMBEDDING_PAIR_INDICES.take(inputs, axis=0).ravel(), pairs.ravel())
    return sums.view(grads.dtype)


class _Pass:
    """One forward pass over a batch of windows, caching the activations for the backward pass.

    Optimised for NumPy: matrix products are small and never taken against a transposed view,
    exponentials are base 2, and each softmax is normalised on its much smaller downstream result.
    """

    def __init__(
        self,
        layers: dict[str, np.ndarray],
        blocks: Blocks,
        exp2: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        self.layers, self.blocks = layers, blocks
        embedded = layers["embedding"].take(blocks.inputs, axis=0)
        embedded_t = embedded.reshape(-1, EMBEDDING_DIM).T.copy()
        n_blocks = len(blocks.targets)
        self.own = embedded[1:]
        self.keys = as_strided(
            embedded, (n_blocks, 2 * STRIDE, EMBEDDING_DIM), embedded.strides
        )
        self.keys_across = as_strided(
            embedded_t,
            (n_blocks, EMBEDDING_DIM, 2 * STRIDE),
            (STRIDE * embedded_t.itemsize, *embedded_t.strides),
        )

        self.queries = _project(self.own, layers["query_key"] * _LOG2_E)
        self.attention = exp2(self.queries @ self.keys_across)
        self.attention *= (
            exp2(layers["distance_bias"] * _LOG2_E)[_DISTANCE] * _CAUSAL_MASK
        )
        self.attention[blocks.opens_text, :, :STRIDE] = 0
        self.scale = np.repeat(
            1 / _weighted_sums(self.attention, _ONES), EMBEDDING_DIM, axis=2
        )
        self.context = self.attention @ self.keys
        self.context *= self.scale
        self.hidden = _project(self.context, layers["value"])
        self.hidden += self.own

        self.odds = exp2(_project(self.hidden, layers["output"].T * _LOG2_E))
        self.prior_odds = exp2(layers["output_bias"][:, 0] * _LOG2_E)
        self.total_odds = _weighted_sums(self.odds, self.prior_odds)
        self.chosen = np.arange(0, self.odds.size, NUM_OUTPUTS) + blocks.targets.ravel()

    def log_probabilities(self) -> np.ndarray:
        logits = np.log(self.odds.take(self.chosen)) + np.log(self.prior_odds).take(
            self.blocks.targets.ravel()
        )
        return (logits - np.log(self.total_odds.ravel()))[self.blocks.is_token.ravel()]

    def gradient(self) -> np.ndarray:
        """Compute the gradient of the summed loss. Call only once: it overwrites and frees cached activations."""
        layers = self.layers
        is_token = self.blocks.is_token
        prior_odds = self.prior_odds[:, None]
        # The gradient with respect to the logits is d_odds times the prior odds.
        d_odds = self.odds
        d_odds *= is_token[..., None] / self.total_odds
        d_odds.ravel()[self.chosen] -= is_token.ravel() / self.prior_odds.take(
            self.blocks.targets.ravel()
        )
        d_hidden = _project(d_odds, prior_odds * layers["output"])
        grads = {
            "output": prior_odds * _outer_sum(d_odds, self.hidden),
            "output_bias": self.prior_odds * d_odds.sum(axis=0).sum(axis=0),
            "value": _outer_sum(self.context, d_hidden),
        }

        d_context = _project(d_hidden, layers["value"].T)
        d_context *= self.scale
        # Free these now so the next allocations reuse memory that is still in the CPU cache.
        del d_odds, self.odds, self.hidden, self.scale
        d_scores = d_context @ self.keys_across
        d_scores -= _weighted_sums(d_context * self.context, _ONES[:EMBEDDING_DIM])
        d_scores *= self.attention
        d_queries = d_scores @ self.keys
        grads["query_key"] = _outer_sum(self.own, d_queries)
        grads["distance_bias"] = np.bincount(
            _DISTANCE[_CAUSAL_MASK], d_scores.sum(axis=0)[_CAUSAL_MASK]
        )

        self.queries /= _LOG2_E
        d_embedded = np.zeros(
            (len(d_hidden) + 1, STRIDE, EMBEDDING_DIM), d_hidden.dtype
        )
        np.add(d_hidden, _project(d_queries, layers["query_key"].T), out=d_embedded[1:])
        for d_keys, half in (
            (d_embedded[:-1], slice(STRIDE)),
            (d_embedded[1:], slice(STRIDE, None)),
        ):
            d_keys += self.attention[..., half].mT @ d_context
            d_keys += d_scores[..., half].mT @ self.queries
        grads["embedding"] = _sum_embedding_gradients(self.blocks.inputs, d_embedded)
        return np.concatenate(
            [grads[name].ravel() for name in _LAYER_SHAPES], dtype=d_hidden.dtype
        )
