"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Gates use the softsign activation, x / (1 + |x|), which is shaped like tanh but is much cheaper.
Arrays hold both directions at once; the backward direction reads the window in reverse.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_VOCAB_SIZE = PADDING + 1
_UPDATE, _RESET, _CANDIDATE = range(3)


class _StepCache(NamedTuple):
    """Intermediate values from one time step, cached for backpropagation."""

    rows: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteGru(NamedTuple):
    """GRU weights. Axes are gate, direction, byte, hidden unit and label, where applicable."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialise random weights, varying the update gate bias for short- and long-term memory."""
        inputs = rng.normal(0, 0.1, (3, 2 * _VOCAB_SIZE, hidden_size))
        inputs[_UPDATE] += np.linspace(-6, 2, hidden_size)
        recurrent = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
        readout = rng.normal(0, hidden_size**-0.5, (2, hidden_size, num_labels))
        return cls(
            *(
                w.astype(np.float32)
                for w in (inputs, recurrent, readout, np.zeros(num_labels))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte probabilities (time, label, window) for `windows` (time, window)."""
        return self._softmax(self._steps(windows), windows.shape)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteGru"]:
        """Return the mean per-byte cross-entropy loss and its gradients, using backpropagation."""
        steps = list(self._steps(windows))
        errors = self._softmax(iter(steps), windows.shape)
        loss_weights = (windows != PADDING).astype(errors.dtype)
        loss_weights /= loss_weights.sum()
        target_index = np.s_[:, labels, np.arange(len(labels))]
        loss = -float((np.log(errors[target_index] + 1e-30) * loss_weights).sum())
        errors[target_index] -= 1
        errors *= loss_weights[:, None]

        grads = ByteGru(*map(np.zeros_like, self))
        grads.bias[:] = errors.sum((0, 2))
        d_state = np.zeros_like(steps[0].state)
        d_inputs = []
        for t, step in reversed(list(enumerate(steps))):
            d_logits = np.stack([errors[t], errors[-1 - t]]).transpose(0, 2, 1)
            grads.readout[:] += step.state.transpose(0, 2, 1) @ d_logits
            d_state += d_logits @ self.readout.transpose(0, 2, 1)
            update, reset = step.gates
            d_candidate = d_state * update * (1 - np.abs(step.candidate)) ** 2
            d_update = d_state * (step.candidate - step.previous)
            d_preactivations = np.stack(
                [d_update, d_candidate * step.recalled, d_candidate]
            )
            d_preactivations[:_CANDIDATE] *= 0.5 * (1 - np.abs(2 * step.gates - 1)) ** 2
            d_inputs.append(d_preactivations.copy())
            d_preactivations[_CANDIDATE] *= reset
            grads.recurrent[:] += step.previous.transpose(0, 2, 1) @ d_preactivations
            d_state *= 1 - update
            d_state += (d_preactivations @ self.recurrent.transpose(0, 1, 3, 2)).sum(0)

        input_ids = np.ravel([step.rows for step in reversed(steps)])
        d_inputs_by_unit = np.stack(d_inputs).transpose(1, 4, 0, 2, 3)
        for gate, unit in np.ndindex(d_inputs_by_unit.shape[:2]):
            grad_sums = np.bincount(
                input_ids, d_inputs_by_unit[gate, unit].ravel(), 2 * _VOCAB_SIZE
            )
            grads.inputs[gate, :, unit] = grad_sums
        return loss, grads

    def _steps(self, windows: np.ndarray) -> Iterator[_StepCache]:
        state = np.zeros(
            (2, windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype
        )
        for input_ids in np.stack(
            [windows, windows[::-1] + _VOCAB_SIZE], axis=1
        ).astype(np.intp):
            input_proj = self.inputs.take(input_ids, axis=1)
            hidden_proj = state @ self.recurrent
            gates = input_proj[:_CANDIDATE]
            candidate = input_proj[_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            _softsign(gates)
            gates += 1
            gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            _softsign(candidate)
            prev_state = state
            state = state + gates[_UPDATE] * (candidate - state)
            yield _StepCache(
                input_ids, prev_state, gates, hidden_proj[_CANDIDATE], candidate, state
            )

    def _softmax(
        self, steps: Iterator[_StepCache], shape: tuple[int, int]
    ) -> np.ndarray:
        logits = np.zeros((shape[0], len(self.bias), shape[1]), self.bias.dtype)
        for t, step in enumerate(steps):
            forward, backward = self.readout.transpose(0, 2, 1) @ step.state.transpose(
                0, 2, 1
            )
            logits[t] += forward
            logits[-1 - t] += backward
        logits += self.bias[:, None]
        logits -= logits.max(1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(1, keepdims=True)
        return logits


def train(
    network: ByteGru,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Train in place with Adam, decaying the learning rate to zero over `num_steps` batches."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (windows, labels) in zip(range(1, num_steps + 1), batches):
        _, grads = network.gradients(windows, labels)
        grad_norm = sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad /= max(1.0, grad_norm)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)


def _softsign(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale
