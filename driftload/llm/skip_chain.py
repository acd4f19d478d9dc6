"""A skip-chain conditional random field (CRF) for token labelling.

In addition to the linear-chain edges between adjacent tokens, skip edges connect similar distant
tokens and share one potential table. This lets a name recognised in one context propagate to
mentions with no contextual cues (Sutton and McCallum, "Collective segmentation and labeling of
distant entities in information extraction", 2004). The graph has cycles, so both training and
inference compute marginals with loopy belief propagation.

Each group of similar tokens forms a star around its *hub*, the token most likely to be an entity,
so the hub's evidence reaches every member in one step. The hub combines incoming messages by
geometric mean rather than product: repeated mentions are not independent evidence, and enough
uninformative ones would otherwise outweigh an informative one.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from driftload.llm.tokens import Tokens

# A message has converged when its relative change in one sweep is below this tolerance.
_TOLERANCE = 1e-5

# Apply increasing damping after this many sweeps so that oscillating messages also converge.
_UNDAMPED_SWEEPS = 30

# Features are bucketed by this many leading hash bits, then compared on the full hash.
_HASH_BUCKET_BITS = 20

# Minimum document frequency of a feature. Rarer features would overfit the training texts.
_MIN_TEXTS = 4

# Clip log-potentials to these bounds so that message products fit in float32.
_EDGE_LIMIT, _SCORE_FLOOR = 4.0, -25.0

# Initial learning rate, squared-gradient decay rate and L2 penalty.
_STEP, _MEMORY, _PENALTY = 0.5, 0.7, 0.3


@dataclass(frozen=True, eq=False)
class SkipChain:
    """CRF weights per known feature and label, and per label pair on chain and skip edges.

    Label 0 is the background class. Weight row 0 is reserved for unknown features and is zero.
    """

    known: np.ndarray
    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls, tokens: Tokens, labels: np.ndarray, num_labels: int, epochs: int
    ) -> "SkipChain":
        """Fit ``num_labels`` classes by maximising the approximate likelihood with RMSProp."""
        vocabulary = _common_features(tokens)
        sizes = len(vocabulary), num_labels, num_labels
        model = cls(
            vocabulary, *(np.zeros((size, num_labels), np.float32) for size in sizes)
        )
        parameters = model.weights, model.chain, model.skip
        sq_grad_sums = [np.zeros_like(param) for param in parameters]
        feature_rows = model._rows(tokens)
        one_hot = np.eye(num_labels, dtype=np.float32)[:, labels]
        for learning_rate in np.linspace(_STEP, 0, epochs, endpoint=False):
            for param, sq_grad_sum, grad in zip(
                parameters, sq_grad_sums, model._slopes(tokens, feature_rows, one_hot)
            ):
                grad = grad - _PENALTY * param
                sq_grad_sum[:] = _MEMORY * sq_grad_sum + grad**2
                param += learning_rate * grad / np.sqrt(sq_grad_sum + 0.1)
            model.weights[0] = 0
            for edge_weights in (model.chain, model.skip):
                np.clip(edge_weights, -_EDGE_LIMIT, _EDGE_LIMIT, out=edge_weights)
        return cls(vocabulary, *parameters)

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return marginal probabilities with shape ``(num_labels, num_tokens)``."""
        return _normalize(self._propagate(tokens, self._rows(tokens))[0])

    @cached_property
    def _row_of_slot(self) -> np.ndarray:
        row_by_bucket = np.zeros(1 << _HASH_BUCKET_BITS, np.int32)
        row_by_bucket[_hash_buckets(self.known)] = np.arange(len(self.known))
        return row_by_bucket

    def _rows(self, tokens: Tokens) -> np.ndarray:
        feature_rows = self._row_of_slot.take(_hash_buckets(tokens.features))
        return feature_rows * (self.known.take(feature_rows) == tokens.features)

    def _propagate(
        self, tokens: Tokens, feature_rows: np.ndarray
    ) -> tuple[np.ndarray, list["_Edges"]]:
        scores = np.ascontiguousarray(
            sum(self.weights.take(rows, axis=0) for rows in feature_rows).T
        )
        beliefs = np.exp(np.maximum(scores - scores.max(axis=0), _SCORE_FLOOR))
        chain_tails = np.flatnonzero(np.diff(tokens.text_no) == 0)
        chain_edges = _Edges(chain_tails, chain_tails + 1, self.chain)
        _propagate_until_converged(
            [chain_edges], beliefs, np.arange(len(tokens.text_no))
        )
        hubs, spokes, exponents = _build_skip_edges(tokens, beliefs)
        skip_edges = [
            _Edges(hubs[mask], spokes[mask], log_potentials, exponents[mask])
            for mask, log_potentials in (
                (hubs < spokes, self.skip),
                (hubs > spokes, self.skip.T),
            )
        ]
        _propagate_until_converged([*skip_edges, chain_edges], beliefs, hubs)
        return beliefs, [chain_edges, *skip_edges]

    def _slopes(
        self, tokens: Tokens, feature_rows: np.ndarray, one_hot: np.ndarray
    ) -> list[np.ndarray]:
        """Return gradients (observed minus expected counts) for feature, chain and skip weights."""
        beliefs, (chain_edges, *skip_edges) = self._propagate(tokens, feature_rows)
        feature_grads = [
            np.bincount(
                feature_rows.ravel(),
                np.tile(residuals, len(feature_rows)),
                len(self.known),
            )
            for residuals in one_hot - _normalize(beliefs)
        ]
        skip_grad = sum(
            (edges.slope(beliefs, one_hot) for edges in skip_edges),
            np.zeros_like(self.skip),
        )
        return [
            np.column_stack(feature_grads),
            chain_edges.slope(beliefs, one_hot),
            skip_grad + skip_grad.T,
        ]


class _Edges:
    """A set of edges sharing one potential table, with their latest messages.

    If ``exponents`` is given, each backward (head-to-tail) message is raised to its edge's exponent.
    """

    def __init__(
        self,
        tails,
        heads,
        log_potentials: np.ndarray,
        exponents: np.ndarray | None = None,
    ):
        self._tails = tails
        self._heads = heads
        self._shares = exponents
        self._potentials = np.exp(log_potentials)
        self._onward, self._back = np.ones(
            (2, len(log_potentials), len(tails)), np.float32
        )

    def pass_messages(
        self, beliefs: np.ndarray, is_active: np.ndarray, step_size: float
    ) -> np.ndarray:
        """Update messages to and from active tokens, and return the unconverged recipients."""
        edge_ids = np.flatnonzero(
            is_active.take(self._tails) | is_active.take(self._heads)
        )
        tails = self._tails.take(edge_ids)
        heads = self._heads.take(edge_ids)
        tail_beliefs, head_beliefs = self._without_own_messages(beliefs, edge_ids)
        forward = _update_messages(
            self._onward, edge_ids, self._potentials.T @ tail_beliefs, step_size
        )
        backward = _update_messages(
            self._back, edge_ids, self._potentials @ head_beliefs, step_size
        )
        _scatter_multiply(beliefs, heads, forward)
        _scatter_multiply(beliefs, tails, self._as_heard(backward, edge_ids))
        return np.concatenate(
            [heads[_exceeds_tolerance(forward)], tails[_exceeds_tolerance(backward)]]
        )

    def slope(self, beliefs: np.ndarray, one_hot: np.ndarray) -> np.ndarray:
        """Return the gradient (observed minus expected counts) for each label pair."""
        edge_ids = np.arange(len(self._tails))
        tail_beliefs, head_beliefs = map(
            _normalize, self._without_own_messages(beliefs, edge_ids)
        )
        tail_beliefs /= (tail_beliefs * (self._potentials @ head_beliefs)).sum(axis=0)
        observed = one_hot[:, self._tails] @ one_hot[:, self._heads].T
        return observed - self._potentials * (tail_beliefs @ head_beliefs.T)

    def _as_heard(self, backward: np.ndarray, edge_ids: np.ndarray) -> np.ndarray:
        return (
            backward
            if self._shares is None
            else backward ** self._shares.take(edge_ids)
        )

    def _without_own_messages(
        self, beliefs: np.ndarray, edge_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tail_beliefs, head_beliefs = (
            beliefs.take(nodes.take(edge_ids), 1)
            for nodes in (self._tails, self._heads)
        )
        backward = self._back.take(edge_ids, 1)
        forward = self._onward.take(edge_ids, 1)
        return tail_beliefs / self._as_heard(backward, edge_ids), head_beliefs / forward


def _build_skip_edges(
    tokens: Tokens, beliefs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hub token, spoke token and message exponent (1 / hub degree) of each skip edge."""
    background_probs = _normalize(beliefs[:, tokens.name_like])[0]
    order = np.lexsort((background_probs, tokens.group))
    members = tokens.name_like[order]
    _, group_starts, sizes = np.unique(
        tokens.group[order], return_index=True, return_counts=True
    )
    hub_degrees = np.repeat(sizes - 1, sizes - 1).astype(np.float32)
    return (
        np.repeat(members[group_starts], sizes - 1),
        np.delete(members, group_starts),
        1 / hub_degrees,
    )


def _propagate_until_converged(
    edge_sets: list[_Edges], beliefs: np.ndarray, active_tokens: np.ndarray
) -> None:
    """Pass messages until convergence. Edges never span texts, so each converges independently."""
    sweeps = 0
    while len(active_tokens):
        sweeps += 1
        step_size = min(1.0, _UNDAMPED_SWEEPS / sweeps)
        is_active = np.zeros(beliefs.shape[1], bool)
        is_active[active_tokens] = True
        updated_tokens = [
            edges.pass_messages(beliefs, is_active, step_size) for edges in edge_sets
        ]
        active_tokens = np.concatenate(updated_tokens)


def _update_messages(
    messages: np.ndarray, edge_ids: np.ndarray, target: np.ndarray, step_size: float
) -> np.ndarray:
    """Apply a damped in-place update to the selected messages and return the update factors."""
    factors = (_normalize(target) / messages.take(edge_ids, 1)) ** step_size
    _scatter_multiply(messages, edge_ids, factors)
    return factors


def _scatter_multiply(
    values: np.ndarray, columns: np.ndarray, factors: np.ndarray
) -> None:
    # View with the canonical dtype: unpickled arrays have dtype copies that make ``at`` much slower.
    for row, row_factors in zip(
        values.view(values.dtype.type), factors.view(factors.dtype.type)
    ):
        np.multiply.at(row, columns, row_factors)


def _exceeds_tolerance(factors: np.ndarray) -> np.ndarray:
    return np.abs(factors - 1).max(axis=0) > _TOLERANCE


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)


def _hash_buckets(features: np.ndarray) -> np.ndarray:
    return (features >> 64 - _HASH_BUCKET_BITS).view(np.int64)


def _common_features(tokens: Tokens) -> np.ndarray:
    features = tokens.features.ravel()
    feature_text_keys = (tokens.features + tokens.text_no.astype(np.uint64)).ravel()
    _, unique_indices = np.unique(feature_text_keys, return_index=True)
    values, doc_freqs = np.unique(features[unique_indices], return_counts=True)
    return np.concatenate([np.zeros(1, np.uint64), values[doc_freqs >= _MIN_TEXTS]])
