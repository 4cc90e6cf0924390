"""Single-step forward and backward passes for the three recurrent cells.

For each gate, ``x_proj = wx x + bx`` projects the step's embedding and ``h_proj = wh h + bh`` projects the hidden
state. A cell's ``step`` returns the new state and the activations cached for backpropagation. For the backward pass,
the cell is constructed from the cached activations of many steps and writes all their local derivatives to
``local_grads`` at once, ``n_slopes`` blocks per row. ``step_back`` then only scales one step's local derivatives by
the upstream gradient, and ``gradients`` splits the result into the gradients of ``x_proj`` and ``h_proj``. The
``d_held`` attribute is a view of the ``h_proj`` blocks.
"""

import numpy as np

SIMPLE_RNN = "simple_rnn"
LSTM = "lstm"
GRU = "gru"

Arrays = tuple[np.ndarray, ...]


class SimpleRnnCell:
    """``h = tanh(x_proj + h_proj)``."""

    gates = "c"
    n_states, n_slopes = 1, 1

    @staticmethod
    def step(
        x_proj: np.ndarray, h_proj: np.ndarray, hidden: np.ndarray
    ) -> tuple[Arrays, Arrays]:
        h_proj += x_proj
        next_hidden = np.tanh(h_proj[0])
        return (next_hidden,), (next_hidden,)

    @staticmethod
    def gradients(grads: np.ndarray) -> Arrays:
        return (_flatten_blocks(grads),) * 2

    def __init__(
        self, wh: np.ndarray, local_grads: np.ndarray, next_hidden: np.ndarray
    ):
        self.wh = wh
        self.d_held = np.subtract(
            1, next_hidden * next_hidden, out=_flatten_blocks(local_grads)
        )

    def step_back(self, step: slice, d_hidden: np.ndarray) -> Arrays:
        d_h_proj = self.d_held[step]
        d_h_proj *= d_hidden
        return (d_h_proj.dot(self.wh),)


class LstmCell:
    """``cell = f * cell + i * c`` and ``h = o * tanh(cell)``, with sigmoid gates i, f and o and a tanh candidate c."""

    gates = "ifoc"
    n_states, n_slopes = 2, 4

    @staticmethod
    def step(
        x_proj: np.ndarray, h_proj: np.ndarray, hidden: np.ndarray, cell: np.ndarray
    ) -> tuple[Arrays, Arrays]:
        h_proj += x_proj
        gates = _sigmoid_inplace(h_proj[:3])
        candidate = np.tanh(h_proj[3], out=h_proj[3])
        in_gate = gates[0]
        forget_gate = gates[1]
        out_gate = gates[2]
        gated_cell = forget_gate * cell
        next_cell = gated_cell + in_gate * candidate
        tanh_cell = np.tanh(next_cell)
        return (out_gate * tanh_cell, next_cell), (
            in_gate,
            forget_gate,
            out_gate,
            candidate,
            gated_cell,
            tanh_cell,
        )

    @staticmethod
    def gradients(grads: np.ndarray) -> Arrays:
        return (_flatten_blocks(grads),) * 2

    def __init__(self, wh: np.ndarray, local_grads: np.ndarray, *cache: np.ndarray):
        in_gate, forget_gate, out_gate, candidate, gated_cell, tanh_cell = cache
        gated_input = in_gate * candidate
        next_hidden = out_gate * tanh_cell
        gate_grads = (
            gated_input * (1 - in_gate),
            gated_cell * (1 - forget_gate),
            next_hidden * (1 - out_gate),
            in_gate - gated_input * candidate,
        )
        self.wh = wh
        self.keep = forget_gate
        self.cell_slope = out_gate - next_hidden * tanh_cell
        self.d_held = np.concatenate(
            gate_grads, axis=1, out=_flatten_blocks(local_grads)
        )

    def step_back(
        self, step: slice, d_hidden: np.ndarray, d_cell: np.ndarray
    ) -> Arrays:
        d_cell += d_hidden * self.cell_slope[step]
        d_h_proj = self.d_held[step]
        d_h_proj *= np.concatenate((d_cell, d_cell, d_hidden, d_cell), axis=1)
        return d_h_proj.dot(self.wh), d_cell * self.keep[step]


class GruCell:
    """``c = tanh(x_proj + r * h_proj)`` and ``h = c + z * (h - c)``, with sigmoid gates r and z."""

    gates = "rzc"
    n_states, n_slopes = 1, 4

    @staticmethod
    def step(
        x_proj: np.ndarray, h_proj: np.ndarray, hidden: np.ndarray
    ) -> tuple[Arrays, Arrays]:
        gates = _sigmoid_inplace(x_proj[:2] + h_proj[:2])
        reset, update = gates[0], gates[1]
        gated_h_proj = reset * h_proj[2]
        candidate = np.tanh(x_proj[2] + gated_h_proj)
        gated_delta = update * (hidden - candidate)
        return (candidate + gated_delta,), (
            reset,
            update,
            gated_h_proj,
            candidate,
            gated_delta,
        )

    @staticmethod
    def gradients(grads: np.ndarray) -> Arrays:
        return _flatten_blocks(grads.take((0, 1, 3), axis=1)), _flatten_blocks(
            grads[:, :3]
        )

    def __init__(self, wh: np.ndarray, local_grads: np.ndarray, *cache: np.ndarray):
        reset, update, gated_h_proj, candidate, gated_delta = cache
        candidate_weight = 1 - update
        x_proj_grad = candidate_weight * (1 - candidate * candidate)
        h_proj_grad = x_proj_grad * reset
        self.wh = wh
        self.update = update
        self.slopes = local_grads
        self.d_held = _flatten_blocks(local_grads[:, :3])
        # Gates r and z have the same derivative for ``x_proj`` and ``h_proj``; the candidate needs one for each.
        gate_grads = (
            (x_proj_grad - h_proj_grad) * gated_h_proj,
            candidate_weight * gated_delta,
            h_proj_grad,
            x_proj_grad,
        )
        np.concatenate(gate_grads, axis=1, out=_flatten_blocks(local_grads))

    def step_back(self, step: slice, d_hidden: np.ndarray) -> Arrays:
        grads = self.slopes[step]
        grads *= d_hidden[:, None]
        return (self.d_held[step] @ self.wh + d_hidden * self.update[step],)


CELLS = {SIMPLE_RNN: SimpleRnnCell, LSTM: LstmCell, GRU: GruCell}
GATES = {name: cell.gates for name, cell in CELLS.items()}

_HALF = np.array(0.5, np.float32)


def _flatten_blocks(blocks: np.ndarray) -> np.ndarray:
    """Return a 2-D view with each row's blocks concatenated."""
    return blocks.reshape(len(blocks), -1)


def _sigmoid_inplace(x: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place, using tanh to avoid overflow."""
    x *= _HALF
    np.tanh(x, out=x)
    x *= _HALF
    x += _HALF
    return x
