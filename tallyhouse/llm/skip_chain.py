"""A skip-chain conditional random field (Sutton and McCallum, 2004), vectorised over many texts.

In addition to chain edges between adjacent tokens, skip edges connect similar tokens at any
distance. These create cycles, so marginals are computed with loopy belief propagation. Each sweep
runs exact inference on every chain and then updates the skip-edge messages. Only those messages are
kept between sweeps, so a text of any length can be processed in batches with the same result.

Label 0 is the background. Edges and some features can only penalise the other labels, so every
entity needs a supporting cue feature somewhere. Repeated mentions with identical features count as
one piece of evidence and share one message. Otherwise, repetition alone could change whether a word
is labelled as an entity.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.words import extend_hash

# Without a cue the background must score strictly higher, or cycles would break ties arbitrarily.
_MIN_UNCERTAINTY = 0.1


@dataclass(frozen=True)
class FeatureGraph:
    """A graph of nodes with hashed features. Edges are stored as two rows: sources and targets.

    Feature arrays have a row per template and a column per node; 0 means no feature. ``cues`` can
    raise or lower a label's score, ``doubts`` can only lower it. ``texts`` is each node's text index.

    A chain edge points to the next node, and a node is the target of at most one skip edge. If the
    graph is one of several batches, a negative source index refers back into earlier batches.
    """

    cues: np.ndarray
    doubts: np.ndarray
    chain: np.ndarray
    skips: np.ndarray
    texts: np.ndarray | int = 0

    @property
    def features(self) -> np.ndarray:
        """All features: ``cues`` stacked on top of ``doubts``."""
        return np.vstack([self.cues, self.doubts])


@dataclass(frozen=True)
class SkipChainCRF:
    """CRF log potentials. ``weights`` has a row per label; column ``i`` is for feature ``known[i]``.

    Each text is iterated independently until its messages change by less than ``tolerance``. Loopy
    belief propagation may never converge, so inference stops after ``max_sweeps`` sweeps.
    """

    known: np.ndarray
    weights: np.ndarray
    chain: np.ndarray
    skips: np.ndarray
    tolerance: float = 0.01
    max_sweeps: int = 100

    def marginals(self, graph: FeatureGraph) -> np.ndarray:
        """Return the marginal probability of each label (row) at each node (column)."""
        probs = np.empty((len(self.weights), graph.cues.shape[1]))
        for beliefs in _SkipEdgeMessages(self, [graph]).settle():
            probs[:, beliefs.nodes] = beliefs.chances
        return probs

    def labels(self, graphs: Iterable[FeatureGraph], confidence: float) -> np.ndarray:
        """Return each node's most likely label, or 0 if its probability is below ``confidence``."""
        messages = _SkipEdgeMessages(self, graphs)
        labels = np.zeros(messages.size, np.uint8)
        for nodes, probs, *_ in messages.settle():
            labels[nodes] = probs.argmax(axis=0) * (probs.max(axis=0) >= confidence)
        return labels


class _Beliefs(NamedTuple):
    """Node marginals (``chances``), and marginals at each edge's endpoints excluding that edge."""

    nodes: np.ndarray
    chances: np.ndarray
    chain_ends: tuple[np.ndarray, np.ndarray]
    skip_ends: tuple[np.ndarray, np.ndarray]


class _GraphBatch:
    """A graph's state between sweeps. Nodes with equal known features share a ``look`` (group id)."""

    def __init__(self, crf: SkipChainCRF, graph: FeatureGraph, start: int):
        columns = _lookup_weight_columns(crf.known, graph)
        feature_hashes = reduce(
            extend_hash, columns, np.zeros(columns.shape[1], np.uint64)
        )
        self._looks, first_idx, group_ids = np.unique(
            feature_hashes, return_index=True, return_inverse=True
        )
        self.start = start
        self.columns = columns[:, first_idx]
        self.look = group_ids.astype(np.int32)
        self.texts = np.broadcast_to(graph.texts, group_ids.shape)
        self.follows = np.zeros(len(group_ids), bool)
        self.follows[graph.chain[1]] = True
        self.heads, self.mentions = (graph.skips + np.array([[start], [0]])).astype(
            np.int32
        )
        self.sent = np.zeros((len(crf.weights), len(self.heads)), crf.weights.dtype)

    def evidence(self) -> np.ndarray:
        """Hash each skip edge by its source node and its target's features."""
        return extend_hash(self._looks[self.look[self.mentions]], self.heads)


class _SkipEdgeMessages:
    """State shared across batches: messages and beliefs at the *heads* (skip-edge source nodes)."""

    def __init__(self, crf: SkipChainCRF, graphs: Iterable[FeatureGraph]):
        self._field, self.portions, self.size = crf, [], 0
        for graph in graphs:
            self.portions.append(_GraphBatch(crf, graph, self.size))
            self.size += graph.cues.shape[1]
        self._shares = list(self._shares_among_alike())
        self._heads = np.unique(
            np.concatenate([np.unique(batch.heads) for batch in self.portions])
        )
        self._head_texts = np.concatenate(
            [
                batch.texts[self._heads[self._heads_in(batch)] - batch.start]
                for batch in self.portions
            ]
        )
        self.n_texts = max(batch.texts.max(initial=0) for batch in self.portions) + 1
        shape = 2, len(crf.weights), len(self._heads)
        self._heard, self._belief = np.zeros(shape, crf.weights.dtype)

    def settle(self) -> Iterator[_Beliefs]:
        """Yield beliefs until convergence or ``max_sweeps``. A node's last beliefs are final."""
        is_text_active = np.ones(self.n_texts, bool)
        for _ in range(self._field.max_sweeps):
            prev_belief = self._belief
            yield from self.sweep(is_text_active)
            has_changed = (
                np.ptp(self._belief - prev_belief, axis=0) > self._field.tolerance
            )
            if not has_changed.any():
                return
            is_text_active = (
                np.bincount(self._head_texts[has_changed], minlength=self.n_texts) > 0
            )

    def sweep(self, is_text_active: np.ndarray) -> Iterator[_Beliefs]:
        """Update the messages of the active texts from those of the previous sweep."""
        chain_factor = np.exp(self._field.chain)
        skip_factor = np.exp(self._field.skips)
        is_head_active = is_text_active[self._head_texts]
        incoming = self._heard * ~is_head_active
        local_belief = np.zeros_like(self._heard)
        for batch, edge_weights in zip(self.portions, self._shares):
            is_node_active = is_text_active[batch.texts]
            nodes = np.flatnonzero(is_node_active)
            positions = np.cumsum(is_node_active) - 1
            edges = np.flatnonzero(is_node_active[batch.mentions])
            head_idx = self._heads.searchsorted(batch.heads[edges])
            mention_pos = positions[batch.mentions[edges]]
            batch_heads = self._heads_in(batch)[is_head_active[self._heads_in(batch)]]
            head_pos = positions[self._heads[batch_heads] - batch.start]

            group_scores = sum(
                self._field.weights.take(template, axis=1) for template in batch.columns
            )
            scores = group_scores.take(batch.look[nodes], axis=1)
            head_probs = _softmax(
                self._belief.take(head_idx, axis=1) - batch.sent.take(edges, axis=1)
            )
            msg_to_mention = np.log(skip_factor.T @ head_probs)
            scores[:, mention_pos] += msg_to_mention
            scores[:, head_pos] += self._heard[:, batch_heads]
            belief, chain_ends = _forward_backward(
                scores, batch.follows[nodes], chain_factor
            )

            mention_probs = _softmax(belief.take(mention_pos, axis=1) - msg_to_mention)
            batch.sent[:, edges] = msg_to_head = np.log(skip_factor @ mention_probs)
            for total, row in zip(incoming, msg_to_head):
                np.add.at(total, head_idx, row * edge_weights[edges])
            local_belief[:, batch_heads] = (
                belief[:, head_pos] - self._heard[:, batch_heads]
            )
            yield _Beliefs(
                batch.start + nodes,
                _softmax(belief),
                chain_ends,
                (head_probs, mention_probs),
            )
        self._heard, self._belief = incoming, np.where(
            is_head_active, local_belief + incoming, self._belief
        )

    def _heads_in(self, batch: _GraphBatch) -> np.ndarray:
        return np.arange(
            *self._heads.searchsorted([batch.start, batch.start + len(batch.look)])
        )

    def _shares_among_alike(self) -> Iterator[np.ndarray]:
        all_hashes = np.concatenate([batch.evidence() for batch in self.portions])
        all_hashes.sort()
        for batch_hashes in map(_GraphBatch.evidence, self.portions):
            counts = all_hashes.searchsorted(
                batch_hashes, "right"
            ) - all_hashes.searchsorted(batch_hashes)
            yield 1 / counts.astype(self._field.weights.dtype)


def _forward_backward(
    scores: np.ndarray, has_prev: np.ndarray, factor: np.ndarray
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Run forward-backward on all chains at once; return log beliefs and edge endpoint marginals."""
    forward, backward = scores.copy(), scores.copy()
    has_next = np.append(has_prev[1:], False)
    targets = np.flatnonzero(has_prev)
    steps, nodes = [], np.flatnonzero(~has_prev)
    while len(nodes := nodes[has_next[nodes]] + 1):
        forward[:, nodes] += np.log(
            factor.T @ _softmax(forward.take(nodes - 1, axis=1))
        )
        steps.append(nodes)
    for nodes in reversed(steps):
        backward[:, nodes - 1] += np.log(
            factor @ _softmax(backward.take(nodes, axis=1))
        )
    endpoint_probs = _softmax(forward.take(targets - 1, axis=1)), _softmax(
        backward.take(targets, axis=1)
    )
    return forward + backward - scores, endpoint_probs


def _lookup_weight_columns(
    known_features: np.ndarray, graph: FeatureGraph
) -> np.ndarray:
    """Map features to weight columns. Unknown features share the last column, which stays zero."""

    def lookup(features: np.ndarray) -> np.ndarray:
        indices = known_features.searchsorted(features).astype(np.int32)
        return np.where(
            np.append(known_features, np.uint64(0))[indices] == features,
            indices,
            len(known_features),
        )

    return np.stack([lookup(template) for template in (*graph.cues, *graph.doubts)])


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _scatter_add(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(indices, row, size) for row in values])


def _expected_pair_counts(
    potential: np.ndarray, source_probs: np.ndarray, target_probs: np.ndarray
) -> np.ndarray:
    """Return the expected count of each label pair over edges with these endpoint marginals."""
    factor = np.exp(potential)
    return factor * (
        source_probs
        / (source_probs * (factor @ target_probs)).sum(axis=0)
        @ target_probs.T
    )


def fit_crf(
    graph: FeatureGraph,
    labels: np.ndarray,
    n_labels: int,
    *,
    min_texts: int = 5,
    penalty: float = 0.02,
    steps: int = 80,
    step_size: float = 0.5,
) -> SkipChainCRF:
    """Fit the CRF to labelled nodes, using Adam to maximise the likelihood with an L2 ``penalty``.

    The gradient is the observed counts minus the expected counts from belief propagation, which is
    warm-started from the previous step. Features in fewer than ``min_texts`` texts are dropped.
    """
    _, first_idx = np.unique(
        extend_hash(graph.features, graph.texts), return_index=True
    )
    features, counts = np.unique(graph.features.ravel()[first_idx], return_counts=True)
    known_features = features[(counts >= min_texts) & (features != 0)]
    one_hot = np.eye(n_labels)[:, labels]
    observed = [
        one_hot[:, src] @ one_hot[:, dst].T for src, dst in (graph.chain, graph.skips)
    ]

    shapes = [
        (n_labels, len(known_features) + 1),
        (n_labels, n_labels),
        (n_labels, n_labels),
    ]
    params, first_moments, second_moments = (
        [np.zeros(shape, np.float32) for shape in shapes] for _ in range(3)
    )
    crf = SkipChainCRF(known_features, *params)
    messages = _SkipEdgeMessages(crf, [graph])
    (batch,), all_active = messages.portions, np.ones(messages.n_texts, bool)
    max_weights = np.append(
        np.where(np.isin(known_features, graph.doubts), -_MIN_UNCERTAINTY, np.inf), 0
    )
    upper_bounds = np.where(np.arange(n_labels)[:, None] > 0, max_weights, 0), 0, 0
    for step in range(1, steps + 1):
        # Updated weights take one sweep to reach the heads and another to propagate back.
        _, beliefs = *messages.sweep(all_active), *messages.sweep(all_active)
        group_residuals = _scatter_add(one_hot - beliefs.chances, batch.look, 0)
        unary_grad = sum(
            _scatter_add(group_residuals, template, len(known_features) + 1)
            for template in batch.columns
        )
        chain_grad = observed[0] - _expected_pair_counts(crf.chain, *beliefs.chain_ends)
        skip_grad = observed[1] - _expected_pair_counts(crf.skips, *beliefs.skip_ends)
        unary_grad[0] = unary_grad[:, -1] = chain_grad[0, 0] = skip_grad[0, 0] = 0
        gradients = unary_grad, chain_grad, (skip_grad + skip_grad.T) / 2
        for param, m, v, gradient, upper_bound in zip(
            params, first_moments, second_moments, gradients, upper_bounds
        ):
            gradient = gradient - penalty * param
            m += 0.2 * (gradient - m)
            v += 0.1 * (gradient**2 - v)
            scale = np.sqrt(v / (1 - 0.9**step)) + 1e-3
            param += step_size * (1 - step / (steps + 1)) * m / (1 - 0.8**step) / scale
            np.minimum(param, upper_bound, out=param)
    return crf
