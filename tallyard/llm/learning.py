"""Flat parameter vectors for small neural networks, and the Adam optimizer (Kingma and Ba, 2015) to train them."""

from __future__ import annotations

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


def unpack_parameters(vector: np.ndarray, shapes: Shapes) -> SimpleNamespace:
    """Split `vector` into named views with the given shapes."""
    arrays = np.split(
        vector, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
    )
    return SimpleNamespace(
        **{
            name: array.reshape(shape)
            for (name, shape), array in zip(shapes.items(), arrays)
        }
    )


def init_parameters(shapes: Shapes, seed: int) -> np.ndarray:
    """Initialize weights from a normal distribution scaled by 1 / sqrt(last dimension), and biases to zero."""
    rng = np.random.default_rng(seed)
    arrays = [
        rng.normal(0, 0 if name.endswith("bias") else shape[-1] ** -0.5, shape)
        for name, shape in shapes.items()
    ]
    return np.concatenate([array.ravel() for array in arrays], dtype=np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class Adam:
    """Adam optimizer that updates `parameters` in place on each step."""

    def __init__(self, parameters: np.ndarray):
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        bias_corrected_rate = (
            learning_rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self._parameters -= (
            bias_corrected_rate * self._mean / (np.sqrt(self._square) + 1e-8)
        )
