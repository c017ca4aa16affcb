"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

The cell follows Cho et al. (2014), with the reset gate applied after the matrix multiplication. Pooling follows
Raffel and Ellis (2015). Inputs have shape ``(steps, windows, features)``. Hidden states are stored as
``(features, windows)`` so that each gate is contiguous in memory.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights, biased so the first input feature raises attention and the logit from the start."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2, hidden_size),
        "output": (2, hidden_size),
    }
    weights = {
        name: rng.normal(0, 0.1, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    weights["gate_bias"] = np.zeros((2, 3 * hidden_size, 1), np.float32)
    weights["gate_bias"][:, hidden_size : 2 * hidden_size] = -2
    (
        weights["input"][:, 2 * hidden_size, 0],
        weights["attention"][:, 0],
        weights["output"][:, 0],
    ) = (1, 3, 3)
    weights["output_bias"] = np.full(1, -2, np.float32)
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


class ForwardPass:
    """A forward pass that computes ``logits`` for a batch of windows. Steps where ``mask`` is false get no attention."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ):
        self._weights, self._inputs = weights, inputs
        self._gates: tuple[list, list] | None = ([], []) if for_training else None
        self._states = [self._recur(direction) for direction in range(2)]
        attention_scores, self._evidence = (
            sum(
                weights[name][direction] @ self._states[direction]
                for direction in range(2)
            )
            for name in ("attention", "output")
        )
        attention_scores = np.where(mask, attention_scores, -np.inf)
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = (self._attention * self._evidence).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights = self._weights
        d_inputs = np.zeros_like(self._inputs)
        gradients = {name: np.zeros_like(value) for name, value in weights.items()}
        gradients["output_bias"] += d_logits.sum()
        d_evidence = self._attention * d_logits
        d_heads = {
            "output": d_evidence,
            "attention": d_evidence * (self._evidence - self._pooled),
        }
        for direction, order in enumerate(_DIRECTIONS):
            states = self._states[direction]
            d_states = sum(
                weights[name][direction][:, None] * d_head[:, None]
                for name, d_head in d_heads.items()
            )
            for name, d_head in d_heads.items():
                gradients[name][direction] = np.einsum("thw,tw->h", states, d_head)
            d_input_proj, d_hidden_proj = self._unroll(direction, d_states[order])
            gradients["input"][direction] = (d_input_proj @ self._inputs[order]).sum(
                axis=0
            )
            gradients["recurrent"][direction] = (
                d_hidden_proj[1:] @ states[order][:-1].swapaxes(1, 2)
            ).sum(axis=0)
            gradients["gate_bias"][direction, :, 0] = d_input_proj.sum(axis=0).sum(
                axis=1
            )
            d_inputs[order] += d_input_proj.swapaxes(1, 2) @ weights["input"][direction]
        return gradients, d_inputs

    def _recur(self, direction: int) -> np.ndarray:
        w_input, w_recurrent, bias = (
            self._weights[name][direction]
            for name in ("input", "recurrent", "gate_bias")
        )
        (num_steps, batch_size, _), hidden_size = (
            self._inputs.shape,
            w_recurrent.shape[1],
        )
        states = np.empty((num_steps, hidden_size, batch_size), self._inputs.dtype)
        state = np.zeros_like(states[0])
        bias = np.repeat(bias, batch_size, axis=1)
        for step in range(num_steps)[_DIRECTIONS[direction]]:
            input_proj = w_input @ self._inputs[step].T
            hidden_proj = w_recurrent @ state
            input_proj += bias
            gates = sigmoid(
                input_proj[: 2 * hidden_size] + hidden_proj[: 2 * hidden_size]
            )
            reset = gates[:hidden_size]
            update = gates[hidden_size:]
            candidate = np.tanh(
                input_proj[2 * hidden_size :] + reset * hidden_proj[2 * hidden_size :]
            )
            carry = update * (state - candidate)
            state = np.add(candidate, carry, out=states[step])
            if self._gates:
                self._gates[direction].append(
                    (reset, update, candidate, hidden_proj[2 * hidden_size :], carry)
                )
        return states

    def _unroll(
        self, direction: int, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return the gradients for each step's input and hidden-state projections."""
        reset, update, candidate, hidden_proj, carry = map(
            np.stack, zip(*self._gates[direction])
        )
        candidate_deriv = (1 - update) * (1 - candidate**2)
        gate_derivs = [
            candidate_deriv * hidden_proj * reset * (1 - reset),
            carry * (1 - update),
        ]
        d_hidden_proj = np.stack([*gate_derivs, candidate_deriv * reset], axis=1)
        num_steps, hidden_size, batch_size = d_states.shape
        w_recurrent_t = self._weights["recurrent"][direction].T
        d_next = 0
        for step in reversed(range(num_steps)):
            d_states[step] += d_next
            d_hidden_proj[step] *= d_states[step]
            d_next = d_states[step] * update[step] + w_recurrent_t @ d_hidden_proj[
                step
            ].reshape(3 * hidden_size, batch_size)
        d_input_proj = (
            np.stack([*gate_derivs, candidate_deriv], axis=1) * d_states[:, None]
        )
        return d_input_proj.reshape(num_steps, -1, batch_size), d_hidden_proj.reshape(
            num_steps, -1, batch_size
        )


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected update, with a step size of roughly ``learning_rate`` per weight."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.01 * (gradients[name] ** 2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
