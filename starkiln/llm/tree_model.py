"""A tree-structured conditional random field with binary node labels and exact sum-product inference.

The score of a labelling is the sum of the scores of its positive nodes, plus one entry of a 2 x 2 potential table
per edge. Messages pass up to the roots and back down, vectorised over all nodes at the same depth in all trees.
"""

from typing import NamedTuple

import numpy as np

from starkiln.llm.fitting import minimise

# The few edge potentials are shared by all nodes and unlikely to overfit, so they are only lightly regularised.
EDGE_PENALTY_SHARE = 0.02


class Forest(NamedTuple):
    """Trees stored as flat arrays. Roots have depth 0, and `edge_kinds` selects the potentials of each parent edge."""

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray


class Beliefs(NamedTuple):
    """Positive-label marginals per node, pairwise marginals indexed `[node, parent label, node label]`, and log Z."""

    marginals: np.ndarray
    pairs: np.ndarray
    log_partition: float


def sum_product(
    forest: Forest, scores: np.ndarray, edge_potentials: np.ndarray
) -> Beliefs:
    """Compute exact marginals from log-space node scores and `edge_potentials[kind, parent label, child label]`."""
    roots, *levels = np.split(
        np.argsort(forest.depths, kind="stable"),
        np.cumsum(np.bincount(forest.depths))[:-1],
    )
    subtree_scores = np.column_stack([np.zeros(len(scores)), scores])
    pairs = np.zeros((len(scores), 2, 2))
    for level in reversed(levels):
        joint = (
            edge_potentials[forest.edge_kinds[level]] + subtree_scores[level, None, :]
        )
        messages = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
        pairs[level] = np.exp(joint - messages[:, :, None])
        for label in (0, 1):
            np.add.at(
                subtree_scores[:, label], forest.parents[level], messages[:, label]
            )
    log_partitions = np.logaddexp(subtree_scores[roots, 0], subtree_scores[roots, 1])
    marginals = np.zeros_like(subtree_scores)
    marginals[roots] = np.exp(subtree_scores[roots] - log_partitions[:, None])
    # At this point `pairs` holds P(child | parent); the downward pass multiplies it by the parent's marginal.
    for level in levels:
        pairs[level] *= marginals[forest.parents[level], :, None]
        marginals[level] = pairs[level, 0] + pairs[level, 1]
    return Beliefs(marginals[:, 1], pairs, log_partitions.sum())


def fit(
    forest: Forest,
    features: tuple[np.ndarray, np.ndarray],
    labels: np.ndarray,
    prior_potentials: np.ndarray,
    penalty: float,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and edge potentials by maximising the L2-regularised likelihood.

    `features` holds parallel arrays of node and feature indices. The penalty shrinks the weights towards zero and
    the edge potentials towards `prior_potentials`. Before the penalty, the gradient of the loss is the expected
    minus the observed count of each feature and of each label pair per edge kind.
    """
    node_ids, feature_ids = features
    num_features = feature_ids.max() + 1
    num_cells = prior_potentials.size
    cells = (4 * forest.edge_kinds[:, None] + np.arange(4)).ravel()
    observed_cells = (4 * forest.edge_kinds + 2 * labels[forest.parents] + labels)[
        forest.depths > 0
    ]
    observed = np.append(
        np.bincount(feature_ids, labels[node_ids]),
        np.bincount(observed_cells, minlength=num_cells),
    )
    penalties = penalty * np.append(
        np.ones(num_features), np.full(num_cells, EDGE_PENALTY_SHARE)
    )

    def penalised_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.bincount(node_ids, parameters[feature_ids], len(labels))
        beliefs = sum_product(
            forest,
            scores,
            prior_potentials + parameters[num_features:].reshape(-1, 2, 2),
        )
        expected_cells = np.bincount(cells, beliefs.pairs.ravel(), num_cells)
        expected = np.append(
            np.bincount(feature_ids, beliefs.marginals[node_ids]), expected_cells
        )
        loss = (
            beliefs.log_partition
            - observed @ parameters
            + penalties @ parameters**2 / 2
        )
        return loss, expected - observed + penalties * parameters

    occurrence_counts = np.append(
        np.bincount(feature_ids), np.bincount(cells, minlength=num_cells)
    )
    fitted = minimise(penalised_loss, penalties + occurrence_counts / 1000, tolerance)
    return fitted[:num_features], prior_potentials + fitted[num_features:].reshape(
        -1, 2, 2
    )
