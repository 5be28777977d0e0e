"""Layers and loss function of the visit recommender.

Each diagnosis, procedure and previous-visit drug adds a learned weight (``votes``) to every drug's
logit. In addition, a hidden layer takes the patient's exponentially decayed drug history, the
pooled molecule neighbourhoods of the visit's codes, and the distribution of their causal roles.
The history has no learned weights, so it is precomputed and each visit can be scored independently.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from stepflow.domain import KINDS, SOURCE_KINDS
from stepflow.functions.arrays import RowGroups, sigmoid
from stepflow.models.descent import Weights
from stepflow.models.layers import Layers, init_layers
from stepflow.models.passes import Block, Sums
from stepflow.operators.interactions import PENALTY_SCALE, count_flagged_interactions
from stepflow.operators.losses import (
    INTERACTION_COEFFICIENT,
    LOG_LOSS_WEIGHT,
    MARGIN_WEIGHT,
    TARGET_INTERACTION_RATE,
)
from stepflow.operators.review import (
    LOGIT_ADJUSTMENT,
    classify_effects,
    compute_max_effects,
)

N_ROLES = 4
# These weights have correlated inputs, so their joint curvature is many times the per-weight value.
# Scaling the curvature speeds up convergence without changing the optimum.
_CURVATURE_FACTORS = {"hidden": 32, "heads": 32, "Med.votes": 8}
# For codes in more than this fraction of visits, a matrix product is faster than summing rows.
_FREQUENT_CODE_THRESHOLD = 1 / 16


@dataclass(frozen=True)
class InteractionTarget:
    """Settings that shift a visit's loss towards the interaction penalty above ``target_rate``."""

    target_rate: float = TARGET_INTERACTION_RATE
    coefficient: float = INTERACTION_COEFFICIENT


def init_weights(
    sizes: Mapping[str, int],
    fixed: Weights,
    hidden_dim: int,
    base_logits: np.ndarray,
    seed: int,
) -> Weights:
    """Initialize the weights so that they produce ``base_logits`` for every visit."""
    n_drugs = sizes["Med"]
    n_inputs = n_drugs + sum(
        fixed[f"{kind}.features"].shape[1] + N_ROLES for kind in KINDS
    )
    code_weights = {f"{kind}.votes": np.zeros((sizes[kind], n_drugs)) for kind in KINDS}
    layers = init_layers(n_inputs, 0, hidden_dim, base_logits, seed)
    return layers | code_weights | {"repeat": np.zeros((2, n_drugs))}


class CodeBatch:
    """Codes of one kind in a batch of visits; ``used`` lists the distinct codes present."""

    def __init__(self, kind: str, fixed: Weights, visits: Block):
        self.rows, tokens = visits[kind]
        self.codes, roles = np.divmod(tokens.astype(np.intp), N_ROLES)
        self._n_visits, self._counts = len(visits["history"]), np.bincount(self.codes)
        self.used = np.flatnonzero(self._counts)
        self.by_visit = RowGroups(self.rows, self.codes, self._n_visits)

        n_codes = self.by_visit.sizes[:, None]
        n_linked = np.bincount(
            self.rows, fixed[f"{kind}.is_linked"][self.codes], self._n_visits
        )
        pooled = self.by_visit.reduce(fixed[f"{kind}.features"])
        pooled[n_linked == 0] += n_codes[n_linked == 0] * fixed[f"{kind}.fallback"]
        role_counts = np.bincount(
            self.rows * N_ROLES + roles, minlength=len(n_codes) * N_ROLES
        )
        self.summary = np.hstack(
            [pooled, role_counts.reshape(-1, N_ROLES)]
        ) / np.maximum(n_codes, 1.0)

    @property
    def flags(self) -> np.ndarray:
        """Multi-hot matrix with one row per visit and one column per code in ``used``."""
        return self._flags(self._counts > 0)

    def add_by_code(
        self, totals: Iterable[np.ndarray], visit_values: Iterable[np.ndarray]
    ) -> None:
        """Sum each per-visit matrix by code and add it in place to its matrix in ``totals``."""
        is_frequent = self._counts > _FREQUENT_CODE_THRESHOLD * self._n_visits
        frequent_codes = np.flatnonzero(is_frequent)
        multi_hot = self._flags(is_frequent)
        rare_codes = self.used[~is_frequent[self.used]]
        rare_mask = ~is_frequent[self.codes]
        pair_keys = np.sort(
            self.codes[rare_mask] * self._n_visits + self.rows[rare_mask]
        )
        group_ids = np.repeat(np.arange(len(rare_codes)), self._counts[rare_codes])
        by_code = RowGroups(group_ids, pair_keys % self._n_visits, len(rare_codes))
        for total, values in zip(totals, visit_values):
            total[frequent_codes] += multi_hot.T @ values
            total[rare_codes] += by_code.reduce(values)

    def _flags(self, code_mask: np.ndarray) -> np.ndarray:
        multi_hot = np.zeros((self._n_visits, code_mask.sum()))
        token_mask = code_mask[self.codes]
        multi_hot[
            self.rows[token_mask], np.cumsum(code_mask)[self.codes[token_mask]] - 1
        ] = 1
        return multi_hot


def nudge_signs(fixed: Weights, visits: Block) -> np.ndarray:
    """Return the sign of the effect review's logit adjustment for each visit and drug.

    The signs do not depend on the learned weights.
    """
    max_effects = []
    for kind in SOURCE_KINDS:
        (rows, tokens), effects = visits[kind], fixed[f"{kind}.effects"]
        codes = tokens // N_ROLES
        max_effects.append(
            compute_max_effects(effects, rows, codes, len(visits["history"]))
        )
    is_weak, is_strong = classify_effects(*max_effects, fixed["limits"])
    return (is_strong & ~is_weak).astype(np.int8) - is_weak


class VisitNetwork:
    """Forward pass over a batch of visits; ``logits`` include the effect review's adjustment."""

    def __init__(self, weights: Weights, fixed: Weights, visits: Block):
        history = visits["history"]
        self._codes = {kind: CodeBatch(kind, fixed, visits) for kind in KINDS}
        summaries = (codes.summary for codes in self._codes.values())
        self._layers = Layers(weights, np.hstack([history, *summaries]))
        self._given = np.zeros_like(history), history
        self._given[0][self._codes["Med"].rows, self._codes["Med"].codes] = 1

        signs = (
            visits["nudge_signs"]
            if "nudge_signs" in visits
            else nudge_signs(fixed, visits)
        )
        self.logits = self._layers.outputs + LOGIT_ADJUSTMENT * signs
        for kind, codes in self._codes.items():
            self.logits += codes.by_visit.reduce(weights[f"{kind}.votes"])
        for repeat_weights, prior_drugs in zip(weights["repeat"], self._given):
            self.logits += repeat_weights * prior_drugs

    @cached_property
    def probabilities(self) -> np.ndarray:
        return sigmoid(self.logits)

    def backward(
        self, gradient: np.ndarray, curvature: np.ndarray | None, sums: Sums
    ) -> None:
        """Accumulate each weight's gradient and optional curvature into ``sums``.

        For the ``votes`` matrices, only the rows of codes present in the batch are updated.
        """
        for name, contribution in self._layers.backward(gradient, curvature).items():
            sums[name] += contribution
        output_derivatives = [gradient] if curvature is None else [gradient, curvature]
        for kind, codes in self._codes.items():
            codes.add_by_code(sums[f"{kind}.votes"], output_derivatives)
        for i, prior_drugs in enumerate(self._given):
            sums["repeat"][0, i] += np.einsum("vd,vd->d", prior_drugs, gradient)
            if curvature is not None:
                sums["repeat"][1, i] += np.einsum(
                    "vd,vd->d", prior_drugs * prior_drugs, curvature
                )


def compute_objective(
    logits: np.ndarray,
    labels: np.ndarray,
    interactions: np.ndarray,
    goal: InteractionTarget,
    probabilities: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each visit's loss, interaction penalty and loss gradient with respect to the logits.

    The loss matches ``losses.compute_training_objective``.
    """
    n_drugs = max(logits.shape[1], 1)
    n_positive = labels.sum(axis=1, keepdims=True)
    p = sigmoid(logits) if probabilities is None else probabilities
    p_negative = 1 - p
    residual = p - labels
    margin_grad = n_positive / n_drugs - labels
    softplus = np.maximum(logits, 0) - np.log(np.maximum(p, p_negative))
    log_loss = (softplus.sum(axis=1) - np.vecdot(labels, logits)) / n_drugs
    base_loss = LOG_LOSS_WEIGHT * log_loss + MARGIN_WEIGHT * np.vecdot(
        margin_grad, residual
    )

    symmetric_interactions = interactions + interactions.T
    penalty_grad = p @ (PENALTY_SCALE * symmetric_interactions)
    penalty = np.vecdot(penalty_grad, p) / 2

    _, n_pairs, n_interacting = count_flagged_interactions(logits >= 0, interactions)
    rate = n_interacting / np.maximum(n_pairs, 1)
    beta = np.exp(np.minimum(goal.coefficient * (1 - rate / goal.target_rate), 0))

    gradient = (
        MARGIN_WEIGHT * beta[:, None] * margin_grad + (1 - beta[:, None]) * penalty_grad
    )
    gradient *= p
    gradient *= p_negative
    gradient += LOG_LOSS_WEIGHT / n_drugs * beta[:, None] * residual
    return beta * base_loss + (1 - beta) * penalty, penalty, gradient


def backpropagate(
    weights: Weights,
    fixed: Weights,
    goal: InteractionTarget,
    runs: Iterable[Block],
    with_curvature: bool = True,
) -> Sums:
    """Sum the losses, Jaccard scores, and each weight's gradient and curvature over visits."""
    sums = {
        name: np.zeros((1 + with_curvature, *value.shape))
        for name, value in weights.items()
    }
    sums |= {"n_rows": 0, "loss": 0.0, "ddi_loss": 0.0, "ja": 0.0}
    for visits in runs:
        network = VisitNetwork(weights, fixed, visits)
        labels = np.zeros_like(network.logits)
        p = network.probabilities
        labels[visits["targets"]] = 1
        loss, penalty, gradient = compute_objective(
            network.logits, labels, fixed["interactions"], goal, p
        )
        curvature = p * (1 - p) / max(labels.shape[1], 1) if with_curvature else None
        network.backward(gradient, curvature, sums)
        sums["n_rows"] += len(labels)
        sums["loss"] += loss.sum()
        sums["ddi_loss"] += penalty.sum()
        predicted = network.logits >= 0
        actual = labels > 0
        union_size = (predicted | actual).sum(axis=1)
        sums["ja"] += (
            (predicted & actual).sum(axis=1) / np.maximum(union_size, 1)
        ).sum()
    for name, factor in _CURVATURE_FACTORS.items():
        sums[name][1:] *= factor
    return sums
