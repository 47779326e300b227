"""Sparse feature encoding and a ridge regression model persisted as plain tables.

Venue and official cardinality grows with the number of leagues, so categories stay in a DataFrame and are joined.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkline.models import TARGET
from rinkline.models.batches import pack_columns
from rinkline.models.vectors import fit_ridge, build_category_index, with_feature_vector
from rinkline.operators.skew import lookup
from rinkline.sources.schemas import OFFICIAL_COLUMNS, PLAY_COUNT_COLUMNS, UNKNOWN
from rinkline.sources.storage import create_local_dataframe, write_table

CATEGORICAL_COLUMNS = ("venue", *OFFICIAL_COLUMNS)
INTERCEPT = "intercept"

_WEIGHTS_SCHEMA = "feature string, weight double"


def category_features() -> Column:
    """Return an array of a game's categorical features, such as 'venue=Ice Hall'."""
    return pack_columns(
        [
            f"'{name}=' || coalesce(nullif({name}, 'nan'), '{UNKNOWN}')"
            for name in CATEGORICAL_COLUMNS
        ],
        "string",
    )


@dataclass(frozen=True)
class Encoding:
    """The (mean, standard deviation) of each numeric feature and the categorical `feature` values seen in training."""

    scaling: dict[str, tuple[float, float]]
    categories: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, numeric_cols: Sequence[str] = PLAY_COUNT_COLUMNS
    ) -> "Encoding":
        """Fit the encoding on the training games. Constant features get a standard deviation of 1."""
        stat_exprs = [
            f"struct(coalesce(avg({name}), 0), coalesce(nullif(stddev_pop({name}), 0), 1))"
            for name in numeric_cols
        ]
        scaling = dict(
            zip(
                numeric_cols,
                map(tuple, train_df.fillna(0).selectExpr(*stat_exprs).first()),
                strict=True,
            )
        )
        return cls(
            scaling,
            train_df.select(F.explode(category_features()).alias("feature")).distinct(),
        )

    def save(self, path: str) -> None:
        """Write the `scaling` and `categories` tables under `path`."""
        rows = [(name, *stats) for name, stats in self.scaling.items()]
        scaling_df = create_local_dataframe(
            self.categories.sparkSession,
            rows,
            "feature string, mean double, deviation double",
        )
        write_table(scaling_df.coalesce(1), path, "scaling")
        write_table(self.categories, path, "categories")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        """Load a saved encoding."""
        scaling = {
            name: (mean, stddev)
            for name, mean, stddev in spark.read.parquet(f"{path}/scaling").collect()
        }
        return cls(scaling, spark.read.parquet(f"{path}/categories"))

    def standardized(self) -> dict[str, Column]:
        """Return the numeric features standardized with the training statistics, after filling nulls with 0."""
        return {
            name: F.expr(f"(coalesce({name}, 0) - ({mean!r}D)) / {stddev!r}D")
            for name, (mean, stddev) in self.scaling.items()
        }

    def encode(self, games: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Encode games in long format, with one `value` per game and `feature`. Unseen categories are dropped."""
        numeric_features = self.standardized().items()
        entries = [
            F.struct(F.lit(name).alias("feature"), value.alias("value"))
            for name, value in numeric_features
        ]
        one_hot_df = games.select(
            *passthrough_cols,
            F.explode(category_features()).alias("feature"),
            F.lit(1.0).alias("value"),
        )
        matched_df = lookup(one_hot_df, self.categories, ["feature"], "left_semi")
        return games.select(*passthrough_cols, F.inline(F.array(*entries))).unionByName(
            matched_df
        )


@dataclass(frozen=True)
class SparseRidge:
    """Ridge model with the intercept and numeric weights in `weights`, and each category's `weight` in `encoding`."""

    encoding: Encoding
    weights: dict[str, float]

    @classmethod
    def fit(cls, games: DataFrame, penalty: float = 1.0) -> "SparseRidge":
        """Minimize the sum of squared errors plus `penalty` times the sum of squared weights."""
        encoding = Encoding.fit(games)
        numeric_features = F.array(*encoding.standardized().values()).alias("numbers")
        features_df = games.select(
            "game_id", TARGET, numeric_features, category_features().alias("categories")
        )
        categories_df = build_category_index(features_df)
        model = fit_ridge(
            with_feature_vector(features_df, "game_id", categories_df),
            penalty,
            solver="l-bfgs",
        )

        numeric_weights, category_weights = np.split(
            model.coefficients.toArray(), [len(encoding.scaling)]
        )
        weights_df = games.sparkSession.createDataFrame(
            pa.table(
                {"index": np.arange(len(category_weights)), "weight": category_weights}
            )
        )
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(encoding.scaling, numeric_weights.tolist(), strict=True)),
        }
        return cls(
            Encoding(
                encoding.scaling, categories_df.join(weights_df, "index").drop("index")
            ),
            weights,
        )

    def save(self, path: str) -> None:
        """Write the encoding tables and the `weights` table under `path`."""
        self.encoding.save(path)
        weights_df = create_local_dataframe(
            self.encoding.categories.sparkSession, self.weights.items(), _WEIGHTS_SCHEMA
        )
        write_table(weights_df.coalesce(1), path, "weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SparseRidge":
        """Load a saved model without refitting."""
        return cls(
            Encoding.load(spark, path),
            dict(spark.read.parquet(f"{path}/weights").collect()),
        )

    def score(self, games: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return `game_id`, `passthrough_cols` and `prediction` for each game. Unseen categories contribute 0."""
        numeric_features = sorted(self.encoding.standardized().items())
        base = sum(
            (self.weights[name] * value for name, value in numeric_features),
            F.lit(self.weights[INTERCEPT]),
        )
        exploded_df = games.select(
            "game_id",
            *passthrough_cols,
            base.alias("base"),
            F.posexplode(category_features()).alias("slot", "feature"),
        )
        # Sum in slot order so the floating-point result is deterministic regardless of row order.
        effects = " + ".join(
            f"coalesce(max(if(slot = {slot}, weight, NULL)), 0)"
            for slot in range(len(CATEGORICAL_COLUMNS))
        )
        weighted_df = lookup(exploded_df, self.encoding.categories, ["feature"])
        return weighted_df.groupBy("game_id", *passthrough_cols).agg(
            F.expr(f"max(base) + {effects} AS prediction")
        )


def profile_category_cardinality(
    played_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's non-null count and approximate distinct count, per season and overall ('all').

    The estimates use HyperLogLog sketches with a standard error below 1%. Per-season sketches are merged for
    the overall estimate, so games are scanned only once.
    """
    # Sketches ignore empty strings, so prefix every value with a character.
    stack_args = ", ".join(f"'{name}', '=' || {name}" for name in columns)
    season_sketches_df = (
        played_df.selectExpr(
            "season", f"stack({len(columns)}, {stack_args}) AS (feature, value)"
        )
        .groupBy("season", "feature")
        .agg(
            F.count("value").alias("filled_rows"),
            F.hll_sketch_agg("value", 14).alias("sketch"),
        )
    )
    return (
        season_sketches_df.withColumn("season", F.expr("explode(array(season, 'all'))"))
        .groupBy("season", "feature")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
