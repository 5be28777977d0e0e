"""Final layers used by both networks: a hidden layer with a skip connection."""

import numpy as np

from stepflow.models.descent import Weights


def init_layers(
    n_inputs: int, n_skip_inputs: int, n_hidden: int, bias: np.ndarray, seed: int
) -> Weights:
    """Initialize the weights so that the layers output ``bias``.

    Only the last ``n_skip_inputs`` inputs feed the skip connection.
    """
    rng = np.random.default_rng(seed)
    return {
        "hidden": rng.normal(0, max(n_inputs, 1) ** -0.5, (n_inputs, n_hidden)),
        "heads": np.zeros((n_hidden, len(bias))),
        "direct": np.zeros((n_skip_inputs, len(bias))),
        "base": bias,
    }


class Layers:
    """Forward pass over a batch of rows, with activations cached for backpropagation."""

    def __init__(self, weights: Weights, inputs: np.ndarray):
        self._heads = weights["heads"]
        self._inputs = inputs
        self._direct = inputs[:, inputs.shape[1] - len(weights["direct"]) :]
        self._hidden = np.maximum(inputs @ weights["hidden"], 0)
        self.outputs = (
            self._hidden @ self._heads
            + self._direct @ weights["direct"]
            + weights["base"]
        )

    def backward(
        self, grad_output: np.ndarray, curvature: np.ndarray | None = None
    ) -> Weights:
        """Return weight gradients, plus Gauss-Newton curvature if output ``curvature`` is given."""
        is_active = self._hidden > 0
        output_derivs = [grad_output]
        hidden_derivs = [grad_output @ self._heads.T * is_active]
        if curvature is not None:
            output_derivs.append(curvature)
            hidden_derivs.append(curvature @ self._heads.T**2 * is_active)
        return {
            "hidden": linear_backward(self._inputs, *hidden_derivs),
            "heads": linear_backward(self._hidden, *output_derivs),
            "direct": linear_backward(self._direct, *output_derivs),
            "base": np.stack([deriv.sum(axis=0) for deriv in output_derivs]),
        }


def linear_backward(
    inputs: np.ndarray, grad_output: np.ndarray, curvature: np.ndarray | None = None
) -> np.ndarray:
    """Return the gradient and, optionally, the curvature of a linear layer's weight matrix."""
    if curvature is None:
        return (inputs.T @ grad_output)[None]
    return np.stack([inputs.T @ grad_output, (inputs * inputs).T @ curvature])
