"""Hyperparameter presets for the boosted model families."""

import math
from dataclasses import dataclass, replace

# Maximum number of quantile bins per numeric feature, computed on the training set.
MAX_BINS = 256


@dataclass(frozen=True)
class BoostSettings:
    """Gradient boosting hyperparameters.

    Each round is evaluated by log loss on the held-out fold, and the best round is kept. Training stops early when the
    relative improvement is below ``min_gain``. If ``min_gain`` is None, all ``max_trees`` rounds are kept.
    """

    learning_rate: float = 0.05
    max_trees: int = 2000
    max_depth: int = 10
    max_leaves: int = 64
    feature_share: float = 0.8
    min_gain: float | None = 0.001
    balanced: bool = False
    drop_rate: float = 0.0
    leaf_factor: float = 5.0
    seed: int = 42

    def min_leaf(self, n_cases: int) -> int:
        """Return the minimum number of cases per leaf.

        MLlib has no leaf limit or leaf regularization, so the minimum size enforces ``max_leaves``. On small datasets,
        a floor of ``leaf_factor * sqrt(n_cases)`` prevents leaf values from being dominated by noise.
        """
        return math.ceil(
            max(n_cases / self.max_leaves, self.leaf_factor * math.sqrt(n_cases), 1)
        )


STANDARD = BoostSettings()
SLOW = BoostSettings(learning_rate=0.03, max_trees=6000, max_depth=6, feature_share=1.0)
LONG = replace(SLOW, max_trees=12000)
DEEP = replace(STANDARD, max_depth=20)
CONSERVATIVE = replace(STANDARD, learning_rate=0.03, max_depth=16, max_leaves=54)
# Balanced classes start from a much higher loss, so any improvement justifies another round.
BALANCED = replace(STANDARD, balanced=True, min_gain=0.0)
DROPOUT = replace(STANDARD, max_leaves=31, feature_share=1.0, drop_rate=0.1)
SECOND_STAGE = replace(STANDARD, learning_rate=0.01)
