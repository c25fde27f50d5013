"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

Both directions are computed in the same array operations. Arrays are laid out as (step, direction,
feature, window), so that each gate of a step is contiguous in memory.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights, with row blocks for the reset gate, update gate and candidate."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "attention": (2 * n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * n_hidden, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


class ForwardPass:
    """Computes the ``logits`` of a batch of windows and caches activations for backpropagation.

    ``inputs`` has one vector per step and window; ``token_mask`` is false at padding positions.
    """

    def __init__(
        self, weights: Weights, inputs: np.ndarray, token_mask: np.ndarray
    ) -> None:
        self.weights = weights
        self.inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._recur(weights["input"] @ self.inputs.mT + weights["bias"])
        self.outputs = np.concatenate(
            [self.states[1:, 0], self.states[:0:-1, 1]], axis=1
        )
        scores = np.where(token_mask, weights["attention"] @ self.outputs, -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.pooled = np.einsum("tw,tfw->fw", self.attention, self.outputs)
        self.logits = weights["output"] @ self.pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient from the logits to the weights and the inputs."""
        w_attention = self.weights["attention"]
        w_output = self.weights["output"]
        d_step_logits = self.attention * d_logits
        d_scores = d_step_logits * (w_output @ self.outputs - w_output @ self.pooled)
        d_outputs = (
            w_output[:, None] * d_step_logits[:, None]
            + w_attention[:, None] * d_scores[:, None]
        )
        d_forward, d_backward = np.split(d_outputs, 2, axis=1)
        d_input_proj, d_hidden_proj = self._unroll(
            np.stack([d_forward, d_backward[::-1]], axis=1)
        )
        d_inputs = d_input_proj.mT @ self.weights["input"]
        d_weights = {
            "input": (d_input_proj @ self.inputs).sum(axis=0),
            "recurrent": (d_hidden_proj @ self.states[:-1].mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tw,tfw->f", d_scores, self.outputs),
            "output": self.pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _recur(self, input_projections: np.ndarray) -> None:
        n_steps, _, n_rows, n_windows = input_projections.shape
        n_hidden = n_rows // 3
        self.states = np.zeros(
            (n_steps + 1, 2, n_hidden, n_windows), input_projections.dtype
        )
        self.tape = []
        for input_proj, state, next_state in zip(
            input_projections, self.states, self.states[1:]
        ):
            hidden_proj = self.weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            candidate_proj = hidden_proj[:, -n_hidden:]
            candidate = np.tanh(input_proj[:, -n_hidden:] + reset * candidate_proj)
            np.add(candidate, update * (state - candidate), out=next_state)
            self.tape.append((reset, update, candidate_proj, candidate))

    def _unroll(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to each step's input and hidden-state projections."""
        d_input_proj = []
        d_hidden_proj = []
        d_prev_state = 0.0
        for step, (reset, update, candidate_proj, candidate) in reversed(
            list(enumerate(self.tape))
        ):
            d_state = d_states[step] + d_prev_state
            d_candidate_out = d_state * (1 - update)
            d_candidate = d_candidate_out * (1 - candidate**2)
            d_update = d_candidate_out * update * (self.states[step] - candidate)
            d_candidate_proj = d_candidate * reset
            d_reset = d_candidate_proj * candidate_proj * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_reset, d_update, d_candidate_proj], axis=1)
            )
            d_prev_state = (
                d_state * update + self.weights["recurrent"].mT @ d_hidden_proj[-1]
            )
        return np.array(d_input_proj[::-1]), np.array(d_hidden_proj[::-1])


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(
        self, weights: Weights, betas: tuple[float, float] = (0.9, 0.99)
    ) -> None:
        self.weights = weights
        self.decays = betas
        self.n_steps = 0
        self.moments = {name: [0.0, 0.0] for name in weights}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.n_steps += 1
        for name, gradient in gradients.items():
            moments = self.moments[name]
            for i, beta in enumerate(self.decays):
                moments[i] = beta * moments[i] + (1 - beta) * gradient ** (i + 1)
            m_hat, v_hat = (
                moment / (1 - b**self.n_steps)
                for moment, b in zip(moments, self.decays)
            )
            self.weights[name] -= learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
