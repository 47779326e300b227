"""Synthetic game histories with a known signal for tests, both as arrays and as `PairGames`."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from tests.textbook import standardized

HISTORY_SCHEMA = """team_a string, team_b string, tier string, length long, train_games long,
    game_id string, position long, is_test boolean, total_goals int, numbers array<double>, texts array<string>"""


@dataclass(frozen=True)
class History:
    """One team pair's games in chronological order. The first `known` games are the training set."""

    numbers: np.ndarray
    texts: np.ndarray
    totals: np.ndarray
    known: int
    tier: str = "large"

    @classmethod
    def planted(
        cls,
        n_train: int,
        n_test: int = 200,
        tier: str = "large",
        new_category_every: int = 0,
    ) -> "History":
        """Generate four numeric and two categorical features per game, with totals driven by the first of each."""
        rng = np.random.default_rng(n_train)
        n_games = n_train + n_test
        numeric = rng.normal(size=(n_games, 4))
        categorical = rng.integers(3, size=(n_games, 2))
        if new_category_every:
            categorical[:, 1] = np.arange(n_games) // new_category_every
        return cls(
            numeric,
            categorical,
            np.round(8 + 2 * numeric[:, 0] + 2 * (categorical[:, 0] == 1)),
            n_train,
            tier,
        )

    def indicators(self, fit_slice: slice) -> np.ndarray:
        """One-hot encode the categorical features of all games, using the categories seen in `fit_slice`."""
        return np.hstack(
            [column[:, None] == np.unique(column[fit_slice]) for column in self.texts.T]
        )

    def encoded(self, fit_slice: slice) -> np.ndarray:
        """Return the features of all games, with standardization and one-hot encoding fitted on `fit_slice`."""
        return np.hstack(
            [
                standardized(self.numbers[fit_slice], self.numbers),
                self.indicators(fit_slice),
            ]
        )
