"""A small neural network that predicts a masked symbol from its left and right context.

The context embeddings pass through one hidden layer. A two-level hierarchical softmax predicts a group
and then a member of that group, so a prediction costs 48 exponentials rather than 512. Activations are
stored with one column per example, which keeps the softmax vectorised across examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from tallyard.llm.learning import unpack_parameters

CONTEXT_RADIUS = 2
GROUPS, MEMBERS = 16, 32
NUM_SYMBOLS = GROUPS * MEMBERS

# Pads both ends of a text. It appears as context but is never a prediction target.
PAD_SYMBOL = NUM_SYMBOLS

_EMBEDDING, _HIDDEN = 12, 32
PARAMETER_SHAPES = {
    "embedding": (NUM_SYMBOLS + 1, _EMBEDDING),
    "hidden": (_HIDDEN, 2 * CONTEXT_RADIUS * _EMBEDDING),
    "hidden_bias": (_HIDDEN, 1),
    "group": (GROUPS, _HIDDEN),
    "group_bias": (GROUPS, 1),
    "member": (GROUPS, MEMBERS, _HIDDEN),
    "member_bias": (GROUPS, MEMBERS, 1),
}

BATCH_SIZE = 4096


def iter_batches(
    symbols: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (positions, contexts, targets) batches, each sorted by target, covering every position once.

    Each batch takes positions at a fixed stride, so that it samples across all the texts.
    """
    symbols = symbols.astype(np.int16)
    padded = np.insert(symbols, np.repeat(bounds, CONTEXT_RADIUS), PAD_SYMBOL)
    is_target = padded != PAD_SYMBOL
    context_offsets = [*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1)]
    contexts = np.column_stack(
        [np.roll(padded, -offset)[is_target] for offset in context_offsets]
    )
    batch_count = -(-len(symbols) // BATCH_SIZE)
    for batch_index in range(batch_count):
        positions = batch_index + batch_count * np.argsort(
            symbols[batch_index::batch_count], kind="stable"
        )
        yield positions, contexts.take(positions, axis=0).astype(np.intp), symbols[
            positions
        ].astype(np.intp)


def _affine(weights: np.ndarray, inputs: np.ndarray, bias: np.ndarray) -> np.ndarray:
    outputs = weights @ inputs
    outputs += bias
    return outputs


def _clamp_min_inplace(values: np.ndarray, min_value: float) -> None:
    """Clamp to at least `min_value` in place. NumPy vectorises comparison with a row, but not with a scalar."""
    np.maximum(values, np.full(values.shape[1], min_value, values.dtype), out=values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    _clamp_min_inplace(logits, -60)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


def _forward(
    net: SimpleNamespace, contexts: np.ndarray, targets: np.ndarray
) -> SimpleNamespace:
    embeddings = net.embedding.take(contexts, axis=0).reshape(len(targets), -1)
    hidden = _affine(net.hidden, embeddings.T, net.hidden_bias)
    _clamp_min_inplace(hidden, 0)
    group_slices = [
        slice(*bounds)
        for bounds in pairwise(
            np.searchsorted(targets, np.arange(GROUPS + 1) * MEMBERS)
        )
    ]
    member_logits = np.empty((MEMBERS, len(targets)), hidden.dtype)
    for group, group_slice in enumerate(group_slices):
        member_logits[:, group_slice] = _affine(
            net.member[group], hidden[:, group_slice], net.member_bias[group]
        )
    group_logits = _affine(net.group, hidden, net.group_bias)
    return SimpleNamespace(
        seen=embeddings,
        hidden=hidden,
        stretches=group_slices,
        groups=_softmax(group_logits),
        members=_softmax(member_logits),
    )


def log_probabilities(
    parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log-probability of each target in a batch, given its context."""
    activations = _forward(
        unpack_parameters(parameters, PARAMETER_SHAPES), contexts, targets
    )
    example_indices = np.arange(len(targets))
    return np.log(
        activations.groups[targets // MEMBERS, example_indices].astype(float)
        * activations.members[targets % MEMBERS, example_indices]
    )


def loss_gradient(
    parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the gradient of a batch's mean negative log-likelihood."""
    gradient = np.empty_like(parameters)
    net = unpack_parameters(parameters, PARAMETER_SHAPES)
    grads = unpack_parameters(gradient, PARAMETER_SHAPES)
    example_indices = np.arange(len(targets))
    activations = _forward(net, contexts, targets)
    activations.groups[targets // MEMBERS, example_indices] -= 1
    activations.members[targets % MEMBERS, example_indices] -= 1
    grads.group[:], grads.group_bias[:, 0] = (
        activations.groups @ activations.hidden.T,
        activations.groups.sum(axis=1),
    )
    hidden_grad = net.group.T @ activations.groups
    for group, group_slice in enumerate(activations.stretches):
        errors = activations.members[:, group_slice]
        grads.member[group], grads.member_bias[group, :, 0] = (
            errors @ activations.hidden[:, group_slice].T,
            errors.sum(axis=1),
        )
        hidden_grad[:, group_slice] += net.member[group].T @ errors
    hidden_grad *= activations.hidden > 0
    grads.hidden[:], grads.hidden_bias[:, 0] = (
        hidden_grad @ activations.seen,
        hidden_grad.sum(axis=1),
    )
    weights_by_dim = net.hidden.reshape(
        _HIDDEN, 2 * CONTEXT_RADIUS, _EMBEDDING
    ).T.reshape(-1, _HIDDEN)
    symbols = contexts.T.ravel()
    for dim, errors in enumerate(
        (weights_by_dim @ hidden_grad).reshape(_EMBEDDING, -1)
    ):
        grads.embedding[:, dim] = np.bincount(symbols, errors, NUM_SYMBOLS + 1)
    return gradient / len(targets)
