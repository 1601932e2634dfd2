"""Gradient descent utilities for the small neural classifiers."""

import numpy as np

Parameters = dict[str, np.ndarray]

# Adam's first and second moment decay rates (beta1, beta2), and the epsilon that prevents division by zero.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam with decoupled weight decay (AdamW) and linear learning rate decay to zero. Updates parameters in place."""

    def __init__(
        self,
        parameters: Parameters,
        learning_rate: float,
        weight_decay: float,
        n_steps: int,
    ):
        self._parameters = parameters
        self._weight_decay = weight_decay
        self._rates = enumerate(
            np.linspace(learning_rate, 0, n_steps, endpoint=False).tolist(), start=1
        )
        self._means = {name: np.zeros_like(param) for name, param in parameters.items()}
        self._squares = {
            name: np.zeros_like(param) for name, param in parameters.items()
        }

    def step(self, gradients: Parameters) -> None:
        """Apply one optimisation step using the given gradients."""
        step, learning_rate = next(self._rates)
        for name, param in self._parameters.items():
            self._means[name] += (1 - MEAN_DECAY) * (
                gradients[name] - self._means[name]
            )
            self._squares[name] += (1 - SQUARE_DECAY) * (
                gradients[name] ** 2 - self._squares[name]
            )
            m_hat = self._means[name] / (1 - MEAN_DECAY**step)
            v_hat = self._squares[name] / (1 - SQUARE_DECAY**step)
            param -= learning_rate * (
                m_hat / (np.sqrt(v_hat) + EPSILON) + self._weight_decay * param
            )
