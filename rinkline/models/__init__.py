"""League-wide and per-team-pair models for predicting total goals."""

from rinkline.sources.schemas import PAIR_KEY

TARGET = "total_goals"
SEED = 42
# A pair's model is trained on its first `fit_games` games: a fold's training set, all training games, or all games.
FIT_KEY = (*PAIR_KEY, "fit_games")
# A numeric feature is treated as constant if its standard deviation in the training data is below this threshold.
MIN_STDDEV = 1e-6
# Code assigned to categories that do not appear in the training data.
UNSEEN_CATEGORY = -1
