"""A bidirectional GRU for per-byte classification, trained with backpropagation through time.

Sequences are arrays of shape (time, batch) that hold byte values or ``PAD``. Gates and candidate states use the
softsign activation x / (1 + |x|), which is shaped like tanh at a quarter of the cost.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

PAD = 256
_UPDATE, _RESET, _CANDIDATE = range(3)
# Time-axis slices for the forward and backward directions.
_DIRECTIONS = (slice(None), slice(None, None, -1))


@dataclass(frozen=True)
class ByteGRU:
    """Bidirectional GRU weights. The first axis of every array except ``bias`` is the direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        hidden_size: int,
        num_labels: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteGRU":
        """Randomly initialize a network. ``PAD`` has zero input weights, so padding preserves the initial state."""
        inputs = rng.normal(0, 0.1, (2, 3, PAD + 1, hidden_size))
        # Bias the update gates toward retaining state, with a different time scale for each unit.
        inputs[:, _UPDATE] += np.linspace(0, 6, hidden_size)
        inputs[:, :, PAD] = 0
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / hidden_size**0.5, (2, num_labels, hidden_size))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, outputs, np.zeros(num_labels))
            )
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        """All trainable parameters."""
        return self.inputs, self.recurrent, self.outputs, self.bias

    def probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return the probability of each label at every position, with shape (label, time, batch)."""
        return self._softmax(
            [
                self._sweep(i, sequences[order])[1:][order]
                for i, order in enumerate(_DIRECTIONS)
            ]
        )

    def gradients(
        self, sequences: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteGRU"]:
        """Return the mean cross-entropy over non-padding positions and its gradients, given one label per sequence."""
        caches = [], []
        states = [
            self._sweep(i, sequences[order], caches[i])
            for i, order in enumerate(_DIRECTIONS)
        ]
        aligned_states = [states[i][1:][order] for i, order in enumerate(_DIRECTIONS)]
        errors = self._softmax(aligned_states)
        loss_weights = ((sequences != PAD) / np.count_nonzero(sequences != PAD)).astype(
            errors.dtype
        )
        target_index = labels, slice(None), np.arange(len(labels))
        loss = -float(
            (np.log(np.maximum(errors[target_index], 1e-30)).T * loss_weights).sum()
        )
        errors[target_index] -= 1
        errors *= loss_weights

        grads = ByteGRU(*map(np.zeros_like, self.weights))
        grads.bias[:] = errors.sum(axis=(1, 2))
        for i, order in enumerate(_DIRECTIONS):
            grads.outputs[i] = np.tensordot(errors, aligned_states[i], 2)
            state_errors = np.tensordot(errors, self.outputs[i], (0, 0))[order]
            self._back_through_time(
                i, sequences[order], states[i], caches[i], state_errors, grads
            )
        grads.inputs[:, :, PAD] = 0
        return loss, grads

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step per batch of sequences and labels, using the corresponding learning rate."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self.weights] for _ in range(2)
        )
        for step, (batch, lr) in enumerate(zip(batches, learning_rates), 1):
            grads = self.gradients(*batch)[1].weights
            clip_factor = 1 / max(
                1.0, sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
            )
            for weights, grad, first_moment, second_moment in zip(
                self.weights, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (clip_factor * grad - first_moment)
                second_moment += 0.01 * (np.square(clip_factor * grad) - second_moment)
                weights -= (
                    lr
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
                )

    def _sweep(
        self, direction: int, sequences: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return the initial and per-step hidden states. Save activations for backpropagation in ``cache`` if given."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.zeros(
            (len(sequences) + 1, sequences.shape[1], inputs.shape[-1]), inputs.dtype
        )
        for t, tokens in enumerate(sequences):
            input_proj = inputs.take(tokens, axis=1, mode="clip")
            hidden_proj = states[t] @ recurrent
            gates = _softsign(input_proj[:_CANDIDATE] + hidden_proj[:_CANDIDATE])
            gates *= 0.5
            gates += 0.5
            candidate = _softsign(
                input_proj[_CANDIDATE] + gates[_RESET] * hidden_proj[_CANDIDATE]
            )
            np.add(
                candidate, gates[_UPDATE] * (states[t] - candidate), out=states[t + 1]
            )
            if cache is not None:
                cache.append((gates, candidate, hidden_proj[_CANDIDATE]))
        return states

    def _back_through_time(
        self,
        direction: int,
        sequences: np.ndarray,
        states: np.ndarray,
        cache: list,
        errors: np.ndarray,
        grads: "ByteGRU",
    ) -> None:
        grad_inputs = np.zeros((3, *errors.shape), errors.dtype)
        grad_state = np.zeros_like(errors[0])
        for t in reversed(range(len(sequences))):
            gates, candidate, hidden_proj = cache[t]
            grad_state = grad_state + errors[t]
            grad_input = grad_inputs[:, t]
            grad_input[_CANDIDATE] = (
                grad_state * (1 - gates[_UPDATE]) * _softsign_derivative(candidate)
            )
            grad_input[_UPDATE] = grad_state * (states[t] - candidate)
            grad_input[_RESET] = grad_input[_CANDIDATE] * hidden_proj
            grad_input[:_CANDIDATE] *= 0.5 * _softsign_derivative(2 * gates - 1)
            grad_hidden_proj = grad_input.copy()
            grad_hidden_proj[_CANDIDATE] *= gates[_RESET]
            grads.recurrent[direction] += states[t].T @ grad_hidden_proj
            grad_state = grad_state * gates[_UPDATE] + (
                grad_hidden_proj @ self.recurrent[direction].swapaxes(1, 2)
            ).sum(axis=0)
        for gate, unit in np.ndindex(3, errors.shape[-1]):
            unit_grads = grad_inputs[gate, ..., unit].ravel()
            grads.inputs[direction, gate, :, unit] = np.bincount(
                sequences.ravel(), unit_grads, PAD + 1
            )

    def _softmax(self, states: list[np.ndarray]) -> np.ndarray:
        scores = sum(
            np.tensordot(self.outputs[direction], states[direction], (1, 2))
            for direction in range(2)
        )
        scores += self.bias[:, None, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=scale)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activations))
