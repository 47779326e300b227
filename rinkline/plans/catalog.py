"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rinkline.plans import (
    betting,
    feeds,
    game_features,
    league_models,
    loading,
    pair_models,
    pairs,
    streams,
    teams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        loading,
        feeds,
        game_features,
        teams,
        pairs,
        betting,
        league_models,
        pair_models,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
