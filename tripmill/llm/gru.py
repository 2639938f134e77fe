"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax, for use in a task.

Symbol ``s`` is member ``s % members`` of class ``s // members``, so that two small softmaxes stand
in for one over all symbols. Symbol 0 ends a document, and the state starts anew after it.

A stream is dealt into lanes that advance in step, one window at a time. Arrays are laid out as
(step, feature, lane), which keeps every operation on long contiguous rows.
"""

from collections.abc import Iterable, Iterator

import numpy as np

EOS_SYMBOL = 0

Weights = dict[str, np.ndarray]

_SCORING_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 256
_MIN_UPDATES = 64


def init_weights(mass: np.ndarray, width: int, seed: int) -> Weights:
    """Weights that predict symbols by their positive ``mass``, given as (class, member)."""
    random = np.random.default_rng(seed)
    classes, members = mass.shape
    weights = {
        "embedding": random.normal(0, 0.3, (mass.size, width)),
        "input": random.normal(0, width**-0.5, (3 * width, width)),
        "recurrent": random.normal(0, 0.5 * width**-0.5, (3 * width, width)),
        # The update gates start out with memories from two to some twenty steps.
        "gate_bias": np.concatenate((np.linspace(0, 3, width), np.zeros(2 * width)))[
            :, None
        ],
        "class": np.zeros((classes, width)),
        "class_bias": np.log(mass.sum(axis=1) / mass.sum())[:, None],
        "member": np.zeros((classes, members, width)),
        "member_bias": np.log(mass / mass.sum(axis=1, keepdims=True))[:, :, None],
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def log_probabilities(weights: Weights, symbols: np.ndarray, steps: int) -> np.ndarray:
    """The natural logarithm of each symbol's probability, given all of its document before it."""
    document_starts = np.append(0, np.flatnonzero(symbols == EOS_SYMBOL) + 1)
    even_cuts = np.linspace(0, len(symbols), _SCORING_BATCH_SIZE + 1)
    lanes = np.unique(document_starts[np.searchsorted(document_starts, even_cuts)])
    result = np.empty(len(symbols), np.float32)
    for positions, window in _iter_windows(weights, symbols, lanes, steps):
        result[positions] = window.log_probabilities
    return result


def train(
    weights: Weights, streams: Iterable[np.ndarray], steps: int, rate: float
) -> int:
    """Improve the weights in place, by Adam and truncated backpropagation. Counts the symbols."""
    moments = {
        name: np.zeros((2, *values.shape), values.dtype)
        for name, values in weights.items()
    }
    updates = seen = 0
    for symbols in streams:
        lane_count = np.clip(
            len(symbols) // (steps * _MIN_UPDATES), 1, _TRAINING_BATCH_SIZE
        )
        lanes = np.linspace(0, len(symbols), lane_count + 1).astype(np.int64)
        # Fewer lanes give noisier gradients, and therefore take smaller steps.
        lane_rate = rate * float(lane_count / _TRAINING_BATCH_SIZE) ** 0.5
        for _, window in _iter_windows(weights, symbols, lanes, steps):
            updates += 1
            size = lane_rate * (1 - 0.99**updates) ** 0.5 / (1 - 0.9**updates)
            for name, gradient in window.gradients().items():
                mean, square = moments[name]
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient * gradient - square)
                weights[name] -= size * mean / (np.sqrt(square) + 1e-6)
        seen += len(symbols)
    return seen


def _iter_windows(
    weights: Weights, symbols: np.ndarray, lanes: np.ndarray, steps: int
) -> Iterator[tuple[np.ndarray, "Window"]]:
    """Run through all lanes, carrying the state. Yields positions, and the window over them."""
    longest_first = np.argsort(-np.diff(lanes), kind="stable")
    starts = lanes[:-1][longest_first]
    ends = lanes[1:][longest_first]
    state = np.zeros((weights["class"].shape[1], len(starts)), weights["class"].dtype)
    for offset in range(0, ends[0] - starts[0], steps):
        running = np.count_nonzero(starts + offset < ends)
        positions = starts[:running] + np.arange(offset, offset + steps)[:, None]
        present = positions < ends[:running]
        inputs = symbols.take(positions - 1, mode="wrap")
        window = Window(
            weights, state[:, :running], inputs, symbols[positions[present]], present
        )
        state = window.states[-1]
        yield positions[present], window


class Window:
    """The forward pass over ``inputs`` (step, lane). Those ``present`` have ``targets``."""

    def __init__(
        self,
        weights: Weights,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        present: np.ndarray,
    ):
        self._weights, self._inputs = weights, inputs
        self._recur(state)
        self._predict(targets, np.flatnonzero(present))

    def _recur(self, state: np.ndarray) -> None:
        weights, width = self._weights, len(state)
        self._embedded = weights["embedding"].take(self._inputs, axis=0)
        self._goes_on = (self._inputs != EOS_SYMBOL).astype(state.dtype)
        self._gates = weights["input"] @ self._embedded.transpose(0, 2, 1)
        self._gates += weights["gate_bias"]
        self._previous, self._recalled, self.states = np.empty(
            (3, len(self._inputs), *state.shape), state.dtype
        )
        for step, gates in enumerate(self._gates):
            previous = np.multiply(state, self._goes_on[step], out=self._previous[step])
            recalled = weights["recurrent"] @ previous
            update = gates[:width]
            reset = gates[width:-width]
            proposal = gates[-width:]
            gates[:-width] = _sigmoid(gates[:-width] + recalled[:-width])
            np.tanh(proposal + reset * recalled[-width:], out=proposal)
            state = np.add(
                proposal, update * (previous - proposal), out=self.states[step]
            )
            self._recalled[step] = recalled[-width:]

    def _predict(self, targets: np.ndarray, cells: np.ndarray) -> None:
        """Both softmaxes. The targets are sorted by class, so that each class is one product."""
        weights = self._weights
        class_count, members, width = weights["member"].shape
        order = np.argsort(targets // members, kind="stable")
        classes, chosen = np.divmod(targets[order].astype(np.int64), members)
        bounds = np.searchsorted(classes, np.arange(class_count + 1))
        self._classes = [
            (n, slice(*bounds[n : n + 2])) for n in np.flatnonzero(np.diff(bounds))
        ]
        self._cells = cells[order]
        self._hidden = (
            self.states.transpose(0, 2, 1).reshape(-1, width).take(self._cells, axis=0)
        )

        class_logits = weights["class"] @ self._hidden.T
        class_logits += weights["class_bias"]
        member_logits = np.empty((members, len(targets)), class_logits.dtype)
        for number, rows in self._classes:
            product = weights["member"][number] @ self._hidden[rows].T
            np.add(product, weights["member_bias"][number], out=member_logits[:, rows])
        self._of_class = _Softmax(class_logits, classes)
        self._of_member = _Softmax(member_logits, chosen)
        self.log_probabilities = np.empty(len(targets), class_logits.dtype)
        self.log_probabilities[order] = (
            self._of_class.log_chosen + self._of_member.log_chosen
        )

    def gradients(self) -> Weights:
        """Of the mean negative log probability. Nothing flows back into the window before."""
        found, state_errors = self._output_gradients()
        weights = self._weights
        width = self.states.shape[1]
        input_errors, recalled_errors = np.empty(
            (2, *self._gates.shape), self._gates.dtype
        )
        carried = 0
        for step in reversed(range(len(self._gates))):
            gates = self._gates[step]
            errors = input_errors[step]
            update = gates[:width]
            reset = gates[width:-width]
            proposal = gates[-width:]
            error = state_errors[step] + carried
            kept = error * update
            errors[:width] = kept * (1 - update) * (self._previous[step] - proposal)
            errors[-width:] = (error - kept) * (1 - proposal * proposal)
            through_reset = np.multiply(
                errors[-width:], reset, out=recalled_errors[step, -width:]
            )
            errors[width:-width] = through_reset * (1 - reset) * self._recalled[step]
            recalled_errors[step, :-width] = errors[:-width]
            carried = (
                kept + weights["recurrent"].T @ recalled_errors[step]
            ) * self._goes_on[step]

        by_feature = (
            (weights["input"].T @ input_errors).transpose(1, 0, 2).reshape(width, -1)
        )
        inputs = self._inputs.ravel().astype(np.int64)
        symbols = len(weights["embedding"])
        return found | {
            "embedding": np.stack(
                [np.bincount(inputs, row, symbols) for row in by_feature]
            ).T,
            "input": (input_errors @ self._embedded).sum(axis=0),
            "recurrent": (recalled_errors @ self._previous.transpose(0, 2, 1)).sum(
                axis=0
            ),
            "gate_bias": input_errors.sum(axis=0).sum(axis=1, keepdims=True),
        }

    def _output_gradients(self) -> tuple[Weights, np.ndarray]:
        weights = self._weights
        class_errors = self._of_class.errors()
        member_errors = self._of_member.errors()
        found = {
            "class": class_errors @ self._hidden,
            "class_bias": class_errors.sum(axis=1, keepdims=True),
            "member": np.zeros_like(weights["member"]),
            "member_bias": np.zeros_like(weights["member_bias"]),
        }
        hidden_errors = class_errors.T @ weights["class"]
        for number, rows in self._classes:
            errors = member_errors[:, rows]
            found["member"][number] = errors @ self._hidden[rows]
            found["member_bias"][number] = errors.sum(axis=1, keepdims=True)
            hidden_errors[rows] += errors.T @ weights["member"][number]

        steps, width, lanes = self.states.shape
        state_errors = np.zeros((steps * lanes, width), hidden_errors.dtype)
        state_errors[self._cells] = hidden_errors
        return (
            found,
            state_errors.reshape(steps, lanes, width).transpose(0, 2, 1).copy(),
        )


class _Softmax:
    """A softmax over each column of logits, which it overwrites, and one choice per column."""

    def __init__(self, logits: np.ndarray, chosen: np.ndarray):
        self._chosen = chosen * len(chosen) + np.arange(len(chosen))
        logits -= logits.max(axis=0)
        chosen_logits = logits.take(self._chosen)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=0)
        self.log_chosen = chosen_logits - np.log(self._totals)

    def errors(self) -> np.ndarray:
        errors = self._odds * (1 / (self._totals * len(self._chosen)))
        errors.ravel()[self._chosen] -= 1 / len(self._chosen)
        return errors


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(values, -60)))
