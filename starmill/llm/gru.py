"""A bidirectional GRU that predicts class probabilities for every byte of a window.

Windows are the columns of a ``(steps, windows)`` array of bytes. Both directions are computed in
the same NumPy calls: the backward one reads the reversed window and has its own weights. Gates use
``(1 + tanh(a)) / 2``, which equals ``sigmoid(2a)`` and is the cheapest way to compute a sigmoid.
"""

from typing import NamedTuple

import numpy as np

_RESET, _UPDATE, _CANDIDATE = range(3)
_BYTE_VALUES = 256

_WINDOWS_PER_STEP = 48
_LEARNING_RATE = 0.04
_MAX_GRADIENT_NORM = 1.0

# Adam's decay rates (beta1, beta2) for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Network(NamedTuple):
    """The GRU's weights, or their gradients."""

    inputs: np.ndarray  # shape: (gates, directions * byte values, units)
    recurrent: np.ndarray  # shape: (gates, directions, units, units)
    output: np.ndarray  # shape: (directions, classes, units)
    bias: np.ndarray  # shape: (classes, 1)

    @classmethod
    def random(cls, units: int, n_classes: int, rng: np.random.Generator) -> "Network":
        """Initialize small random weights, biasing the update gates to keep the previous state."""
        inputs = rng.normal(0, 0.1, (3, 2 * _BYTE_VALUES, units))
        inputs[_UPDATE] += 0.75
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
        output = rng.normal(0, 1 / np.sqrt(units), (2, n_classes, units))
        params = inputs, recurrent, output, np.zeros((n_classes, 1))
        return cls(*(param.astype(np.float32) for param in params))

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities with shape ``(steps, classes, windows)``."""
        return self._read_out(self._states(_encode_bidirectional(windows)))

    def gradient(
        self, windows: np.ndarray, labels: np.ndarray, loss_weights: np.ndarray
    ) -> "Network":
        """Compute the gradient of the cross-entropy loss, weighted per byte, by backpropagation."""
        input_ids = _encode_bidirectional(windows)
        cache = []
        states = self._states(input_ids, cache)
        d_logits = self._read_out(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= loss_weights[:, None]
        d_logits_by_direction = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states_from_output = d_logits_by_direction.swapaxes(2, 3) @ self.output

        # Derivatives of the next state with respect to each gate's pre-activation.
        # The loop below multiplies them by the state gradient.
        reset, update, candidate, hidden_proj = (
            np.stack(values) for values in zip(*cache)
        )
        d_candidate = (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
        d_update = (states[:-1] - candidate) * 2 * update * (1 - update)
        d_input_proj = np.stack([d_reset, d_update, d_candidate], axis=1)
        d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset], axis=1)

        recurrent_t = np.ascontiguousarray(self.recurrent.swapaxes(2, 3))
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(windows))):
            d_state += d_states_from_output[step]
            d_input_proj[step] *= d_state
            d_hidden_proj[step] *= d_state
            d_state = d_state * update[step] + (d_hidden_proj[step] @ recurrent_t).sum(
                axis=0
            )

        units = states.shape[-1]
        flat_indices = (input_ids[..., None] * units + np.arange(units)).ravel()
        d_embeddings = [
            np.bincount(
                flat_indices, d_input_proj[:, gate].ravel(), self.inputs[gate].size
            )
            for gate in range(3)
        ]
        return Network(
            np.reshape(d_embeddings, self.inputs.shape).astype(self.inputs.dtype),
            (states[:-1, None].swapaxes(3, 4) @ d_hidden_proj).sum(axis=0),
            (d_logits_by_direction @ states[1:]).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _states(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        steps, *batch_shape = input_ids.shape
        states = np.zeros(
            (steps + 1, *batch_shape, self.inputs.shape[-1]), self.inputs.dtype
        )
        for step in range(steps):
            gates = self.inputs.take(input_ids[step], axis=1)
            hidden_proj = states[step] @ self.recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            state = np.subtract(states[step], candidate, out=states[step + 1])
            state *= gates[_UPDATE]
            state += candidate
            if cache is not None:
                cache.append((*gates, hidden_proj[_CANDIDATE]))
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        logits_by_direction = self.output @ states[1:].swapaxes(2, 3)
        scores = logits_by_direction[:, 0] + logits_by_direction[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    loss_mask: np.ndarray,
    units: int,
    steps: int,
    seed: int,
) -> Network:
    """Train a network with Adam on one label per window, scoring only bytes in ``loss_mask``."""
    rng = np.random.default_rng(seed)
    network = Network.random(units, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    sampling_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels),
        (steps, _WINDOWS_PER_STEP),
        p=sampling_weights / sampling_weights.sum(),
    )
    for step, batch in enumerate(batches, start=1):
        loss_weights = loss_mask[:, batch] / np.float32(
            max(loss_mask[:, batch].sum(), 1)
        )
        grads = network.gradient(windows[:, batch], labels[batch], loss_weights)
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        learning_rate = _LEARNING_RATE * min(1.0, 2 * (1 - (step - 1) / steps))
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad = grad * (_MAX_GRADIENT_NORM / max(grad_norm, _MAX_GRADIENT_NORM))
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad**2 - v)
            denominator = np.sqrt(v / (1 - _SQUARE_DECAY**step)) + 1e-6
            param -= learning_rate * m / (1 - _MEAN_DECAY**step) / denominator
    return network


def _encode_bidirectional(windows: np.ndarray) -> np.ndarray:
    values = windows.astype(np.intp)
    return np.ascontiguousarray(np.stack([values, values[::-1] + _BYTE_VALUES], axis=1))
