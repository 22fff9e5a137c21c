"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair. Each
table is the sum of many shallow trees, boosted round-robin so that no feature takes priority.
"""

import itertools
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for training the lookup tables.

    Every ``validation_step``-th row is held out. Boosting stops early when the validation loss has
    not improved by ``tolerance`` for ``patience`` rounds, and the best round's tables are kept.
    """

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    tree_depth: int = 2
    learning_rate: float = 0.1
    leaf_penalty: float = 2.0
    validation_step: int = 5
    tolerance: float = 1e-4
    patience: int = 5


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` with one axis for each of its ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of feature values."""
        bins = [
            np.searchsorted(e, values[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model whose lookup tables can be inspected or plotted individually."""

    intercept: float
    terms: tuple[Term, ...]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Sum the intercept and term contributions for each row of feature values."""
        baseline = np.full(len(values), self.intercept)
        return sum(
            (term.table.take(term.cells(values)) for term in self.terms), baseline
        )

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of feature values."""
        return _sigmoid(self.log_odds(values))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at quantiles and evenly spaced points.

    The evenly spaced points put an edge in every wide gap, which quantile bins alone would span.
    """
    distinct = np.unique(column)
    quantiles = np.quantile(
        column, np.linspace(0, 1, num_bins - num_bins // 4 + 1), method="lower"
    )
    candidates = np.append(
        quantiles, np.linspace(distinct[0], distinct[-1], num_bins // 4)
    )
    lower_indices = np.unique(np.searchsorted(distinct, candidates, "right") - 1)[:-1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


class _Booster:
    """Newton boosting with logistic loss; ``log_odds`` is updated after each tree."""

    def __init__(
        self,
        values: np.ndarray,
        labels: np.ndarray,
        model: AdditiveModel,
        settings: BoostingConfig,
    ) -> None:
        self.values = values
        self.labels = labels
        self.model = model
        self.settings = settings
        self.log_odds = model.log_odds(values)
        self.validating = np.arange(len(labels)) % settings.validation_step == 0

    def _histogram(self, term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the training rows' residuals and Hessians per cell, stacked on the last axis."""
        probs = _sigmoid(self.log_odds)
        row_stats = (self.labels - probs, probs * (1 - probs))
        totals = [
            np.bincount(cells, stat * ~self.validating, term.table.size)
            for stat in row_stats
        ]
        return np.stack(totals, axis=-1).reshape(*term.table.shape, 2)

    def _gain(self, totals: np.ndarray) -> np.ndarray:
        return totals[..., 0] ** 2 / (totals[..., 1] + self.settings.leaf_penalty)

    def _quadrant_gains(self, hist_2d: np.ndarray) -> np.ndarray:
        """Return the gain from splitting a 2D histogram after each row and column."""
        cumulative = hist_2d.cumsum(axis=0).cumsum(axis=1)
        rows = cumulative[:, -1:]
        columns = cumulative[-1:]
        total = cumulative[-1, -1]
        quadrants = (
            cumulative,
            rows - cumulative,
            columns - cumulative,
            total - rows - columns + cumulative,
        )
        return sum(map(self._gain, quadrants))

    def _tree(self, histogram: np.ndarray, depth: int) -> np.ndarray:
        """Fit a tree up to the given depth and return the leaf value of each cell.

        For a feature pair, each split is scored together with the best split on the other axis,
        since a pure interaction yields no gain on either axis alone.
        """
        shape = histogram.shape[:-1]
        total = histogram.reshape(-1, 2).sum(axis=0)
        best_gain, best_split = self._gain(total), None
        for axis in (axis for axis, size in enumerate(shape) if depth and size > 1):
            hist_2d = np.moveaxis(histogram, axis, 0).reshape(shape[axis], -1, 2)
            hist_2d = hist_2d if depth > 1 else hist_2d.sum(axis=1, keepdims=True)
            gains = self._quadrant_gains(hist_2d).max(axis=1)[:-1]
            if gains.max() > best_gain:
                best_gain = gains.max()
                best_split = (axis, int(gains.argmax()) + 1)
        if best_split is None:
            return np.full(shape, total[0] / (total[1] + self.settings.leaf_penalty))
        axis, split_index = best_split
        children = np.split(histogram, [split_index], axis)
        return np.concatenate(
            [self._tree(child, depth - 1) for child in children], axis
        )

    def interaction_strength(self, pair: Term) -> float:
        """Return the gain on the residuals from a feature pair's best quadrant split."""
        return float(
            self._quadrant_gains(self._histogram(pair, pair.cells(self.values))).max()
        )

    def _validation_loss(self) -> float:
        log_odds = self.log_odds[self.validating]
        labels = self.labels[self.validating]
        return float(np.mean(np.logaddexp(0, log_odds) - labels * log_odds))

    def boost(self, terms: list[Term]) -> AdditiveModel:
        """Fit the all-zero ``terms``, one tree each per round, and return the extended model."""
        settings = self.settings
        cells_by_term = [term.cells(self.values) for term in terms]
        tables = best_tables = [term.table for term in terms]
        best_loss = self._validation_loss()
        rounds_since_best = 0
        while rounds_since_best < settings.patience:
            tables = list(tables)
            for i, (term, cells) in enumerate(zip(terms, cells_by_term)):
                tree = self._tree(self._histogram(term, cells), settings.tree_depth)
                tables[i] = tables[i] + settings.learning_rate * tree
                self.log_odds += settings.learning_rate * tree.take(cells)
            rounds_since_best += 1
            if (loss := self._validation_loss()) < best_loss - settings.tolerance:
                best_loss, best_tables, rounds_since_best = loss, tables, 0
        fitted_terms = (
            Term(t.features, t.edges, table) for t, table in zip(terms, best_tables)
        )
        return AdditiveModel(self.model.intercept, (*self.model.terms, *fitted_terms))


def fit(
    values: np.ndarray, labels: np.ndarray, settings: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Rows should be in random order. With no rows, the model always predicts a probability of 0.5.
    """
    positives = labels.sum()
    model = AdditiveModel(
        float(np.log((positives + 1) / (len(labels) - positives + 1))), ()
    )
    if not len(labels):
        return model
    features = range(values.shape[1])
    main_edges = [_compute_bin_edges(column, settings.bins) for column in values.T]
    main_effects = [_init_term((feature,), main_edges) for feature in features]
    model = _Booster(values, labels, model, settings).boost(main_effects)

    booster = _Booster(values, labels, model, settings)
    pair_edges = [_compute_bin_edges(column, settings.pair_bins) for column in values.T]
    pairs = [
        _init_term(pair, pair_edges) for pair in itertools.combinations(features, 2)
    ]
    pairs.sort(key=booster.interaction_strength, reverse=True)
    return booster.boost(pairs[: settings.pairs])
