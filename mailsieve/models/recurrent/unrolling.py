"""Forward and backward passes of a recurrent cell over one batch of sequences within a task.

All sequences share the same states while they consume left padding. The padding is therefore processed once, in batch
slot 0, and each sequence gets its own slot, initialized from that state, only when its first token is reached.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from mailsieve.models.batches import spans
from mailsieve.models.recurrent.cells import CELLS, GATES, Arrays

_CONVERGENCE_CHECK_INTERVAL = 8
# Local derivatives are computed for about this many rows at a time, so that they stay in the CPU cache.
_ROWS_PER_CHUNK = 512


class LayerWeights(NamedTuple):
    """All non-embedding weights, as views of one flat vector. The first axis of the cell weights indexes the gate."""

    wx: np.ndarray
    wh: np.ndarray
    bx: np.ndarray
    bh: np.ndarray
    w_out: np.ndarray
    b_out: np.ndarray


@dataclass(frozen=True)
class NetworkConfig:
    """Cell type and dimensions. If ``n_steps`` is set, every sequence is left-padded with id 0 to that length."""

    cell: str
    width: int
    hidden: int
    n_steps: int | None = None

    def __post_init__(self):
        if self.cell not in GATES:
            raise ValueError(
                f"unknown cell {self.cell!r}; choose among {', '.join(GATES)}"
            )

    @property
    def n_dense(self) -> int:
        """The length of the flat parameter vector backing ``LayerWeights``."""
        return sum(map(math.prod, self._layer_shapes()))

    def layers(self, params: np.ndarray) -> LayerWeights:
        """Split a flat vector of ``n_dense`` parameters into per-layer views."""
        shapes = self._layer_shapes()
        bounds = pairwise(accumulate(map(math.prod, shapes), initial=0))
        return LayerWeights(
            *(
                params[start:end].reshape(shape)
                for (start, end), shape in zip(bounds, shapes)
            )
        )

    def _layer_shapes(self) -> list[tuple[int, ...]]:
        n_gates = len(GATES[self.cell])
        hidden = self.hidden
        bias_shape = (n_gates, 1, hidden)
        return [
            (n_gates, hidden, self.width),
            (n_gates, hidden, hidden),
            bias_shape,
            bias_shape,
            (1, hidden),
            (1, 1),
        ]


class Sequences(NamedTuple):
    """Concatenated sequences, stored as indices into an embedding matrix whose row 0 is the padding."""

    rows: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Sequences":
        """Select the sequences at ``indices``, in the given order."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return Sequences(
            self.rows[spans(self.offsets[indices], lengths)],
            np.append(0, np.cumsum(lengths)),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, remaining numerically stable for outputs close to 0."""
    return np.exp(-np.logaddexp(0, -logits))


def compute_final_states(
    config: NetworkConfig,
    layers: LayerWeights,
    vectors: np.ndarray,
    sequences: Sequences,
    tape: list | None = None,
) -> np.ndarray:
    """Return each sequence's final hidden state, recording activations for ``backpropagate`` in ``tape`` if given."""
    lengths = np.diff(sequences.offsets)
    cell_cls = CELLS[config.cell]
    max_length = int(lengths.max(initial=0))
    slots = _assign_batch_slots(lengths)
    padded_rows = np.zeros((max_length, len(lengths) + 1), np.int64)
    padded_rows[spans(max_length - lengths, lengths), np.repeat(slots, lengths)] = (
        sequences.rows
    )
    batch_sizes = 1 + np.searchsorted(
        np.sort(max_length - lengths), np.arange(max_length), side="right"
    )
    input_proj = vectors @ layers.wx.transpose(0, 2, 1) + layers.bx
    wh = layers.wh.transpose(0, 2, 1).copy()
    bh = layers.bh.repeat(len(lengths) + 1, axis=1)

    def forward_step(state: Arrays, rows: np.ndarray) -> Arrays:
        hidden_proj = state[0] @ wh
        hidden_proj += bh[:, : len(rows)]
        next_state, activations = cell_cls.step(
            input_proj.take(rows, axis=1), hidden_proj, *state
        )
        if tape is not None:
            tape.append((rows, state[0], *activations))
        return next_state

    def expand_state(state: Arrays, n_slots: int) -> Arrays:
        """Add batch slots initialized from the padding state, or from zeros if sequences are not padded."""
        if n_slots == len(state[0]):
            return state
        new_slots = (
            (part[:1] * bool(config.n_steps)).repeat(n_slots - len(part), axis=0)
            for part in state
        )
        return tuple(map(np.concatenate, zip(state, new_slots)))

    state, padding = (
        np.zeros((1, config.hidden), vectors.dtype),
    ) * cell_cls.n_states, np.zeros(1, np.int64)
    for step in range((config.n_steps or 0) - max_length):
        prev_state, state = state, forward_step(state, padding)
        if (
            step % _CONVERGENCE_CHECK_INTERVAL == _CONVERGENCE_CHECK_INTERVAL - 1
            and _has_converged(prev_state, state)
        ):
            break
    for rows, n_active in zip(padded_rows, batch_sizes.tolist()):
        state = forward_step(expand_state(state, n_active), rows[:n_active])
    return expand_state(state, len(lengths) + 1)[0][slots]


def backpropagate(
    config: NetworkConfig,
    layers: LayerWeights,
    vectors: np.ndarray,
    sequences: Sequences,
    tape: list,
    d_final: np.ndarray,
    out_grads: LayerWeights,
) -> np.ndarray:
    """Backpropagate the final-state gradient, write cell gradients to ``out_grads`` and return that of ``vectors``.

    The backward pass stops early once the state gradient is zero, since earlier steps would contribute nothing.
    """
    if not tape:
        return np.zeros_like(vectors)
    cell_cls, wh, (rows, hidden, *activations) = (
        CELLS[config.cell],
        layers.wh.reshape(-1, config.hidden),
        zip(*tape),
    )
    offsets = list(accumulate(map(len, rows), initial=0))
    rows = np.concatenate(rows)
    derivs, first_step = np.empty(
        (len(rows), cell_cls.n_slopes, config.hidden), hidden[-1].dtype
    ), len(tape)
    d_state = list(
        np.zeros((cell_cls.n_states, len(d_final) + 1, config.hidden), vectors.dtype)
    )
    d_state[0][_assign_batch_slots(np.diff(sequences.offsets))] = d_final
    for n_done, step in enumerate(reversed(range(len(tape)))):
        start, end = offsets[step : step + 2]
        if n_done % _CONVERGENCE_CHECK_INTERVAL == 0:
            _zero_underflowing_gradients(d_state)
        if step < first_step:
            if not any(part.any() for part in d_state):
                derivs[:end] = 0
                break
            first_step = bisect_left(offsets, end - _ROWS_PER_CHUNK, hi=step)
            cell = cell_cls(
                wh,
                derivs[offsets[first_step] : end],
                *(np.concatenate(a[first_step : step + 1]) for a in activations),
            )
        if (n_active := end - start) < len(d_state[0]):
            # Slots added after this step started from the padding state, so their gradients accumulate into its slot.
            for part in d_state if config.n_steps else ():
                part[0] += part[n_active:].sum(axis=0)
            d_state = [part[:n_active] for part in d_state]
        d_state = cell.step_back(
            slice(start - offsets[first_step], end - offsets[first_step]), *d_state
        )

    (d_input_proj, d_hidden_proj), ones = cell_cls.gradients(derivs), np.ones(
        len(rows), vectors.dtype
    )
    d_bx = ones @ d_input_proj
    d_bh = d_bx if d_hidden_proj is d_input_proj else ones @ d_hidden_proj
    cell_grads = (
        d_input_proj.T @ vectors.take(rows, axis=0),
        d_hidden_proj.T @ np.concatenate(hidden),
        d_bx,
        d_bh,
    )
    for out_grad, gradient in zip(out_grads, cell_grads):
        out_grad[:] = gradient.reshape(out_grad.shape)
    flat_indices = (
        np.arange(vectors.size).reshape(vectors.shape).take(rows, axis=0).ravel()
    )
    d_vectors = np.bincount(
        flat_indices,
        (d_input_proj @ layers.wx.reshape(-1, config.width)).ravel(),
        vectors.size,
    )
    return d_vectors.reshape(vectors.shape).astype(vectors.dtype, copy=False)


def _assign_batch_slots(lengths: np.ndarray) -> np.ndarray:
    """Return each sequence's batch slot, ordered by descending length. Slot 0 is reserved for the padding."""
    return 1 + np.argsort(np.argsort(-lengths, kind="stable"))


def _zero_underflowing_gradients(gradients: Arrays) -> None:
    """Zero gradients whose squares underflow. They do not affect the weights and would decay into slow subnormals."""
    for gradient in gradients:
        gradient[np.abs(gradient) < np.sqrt(np.finfo(gradient.dtype).tiny)] = 0


def _has_converged(prev_state: Arrays, state: Arrays) -> bool:
    """Check whether a padding step changed the state only by rounding error, so further ones can be skipped."""
    return all(
        np.abs(new - old).max() < 4 * np.finfo(new.dtype).eps * np.abs(new).max()
        for old, new in zip(prev_state, state)
    )
