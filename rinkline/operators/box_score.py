"""Home vs. away box score features. All are row-level projections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkline.functions.sides import home_minus_away, per_side_columns

# Guards against division by zero.
EPSILON = 1e-6

SHOOTING_EFFICIENCY = (
    f"coalesce({{own}}_sog, 0) / (coalesce({{other}}_goalies_saves, 0) + {EPSILON})"
)
_SHOTS_AGAINST = "{own}_goalies_total_shots_against"
_DEFENSE_STABILITY = f"coalesce(100D * {{own}}_goalies_saves / if({_SHOTS_AGAINST} = 0, {EPSILON}, {_SHOTS_AGAINST}), 0)"


def with_home_advantage(games: DataFrame) -> DataFrame:
    """Add home-minus-away differences, their combined score and per-side efficiency. Missing values count as 0."""
    differences = home_minus_away(
        savepctg_diff="coalesce(nanvl({own}_goalies_savepctg, 0), 0)",
        faceoff_diff="coalesce(nanvl({own}_faceoffwinningpctg, 0), 0)",
        sog_diff="coalesce({own}_sog, 0)",
        blockedshots_diff="coalesce({own}_blockedshots, 0)",
        pim_diff="coalesce({own}_pim, 0)",
    )
    return games.withColumns(differences).withColumns(
        {
            "pim_total": F.expr("coalesce(home_pim, 0) + coalesce(away_pim, 0)"),
            "home_advantage_score": F.expr(
                "savepctg_diff + faceoff_diff + sog_diff / 10 + blockedshots_diff / 10"
            ),
            "is_home_favored": F.expr("int(savepctg_diff > 0 AND faceoff_diff > 0)"),
            "faceoff_save_interaction": F.expr("faceoff_diff * savepctg_diff"),
            **per_side_columns(
                shooting_efficiency=SHOOTING_EFFICIENCY,
                defense_stability=_DEFENSE_STABILITY,
            ),
        }
    )


def with_shot_shares(games: DataFrame) -> DataFrame:
    """Add shot attempts for and against, with blocked shots (Corsi: cf, ca) and without (Fenwick: ff, fa)."""
    unblocked_sql = "if({own}_sog IS NULL, NULL, total_shots_{own})"
    games = games.withColumns(
        per_side_columns(cf=unblocked_sql + " + {own}_blockedshots", ff=unblocked_sql)
    )
    shares = {}
    for metric in ("cf", "ff"):
        home_share = F.expr(
            f"100D * home_{metric} / (home_{metric} + away_{metric} + {EPSILON})"
        )
        shares |= {
            f"home_{metric}_pct": home_share,
            f"away_{metric}_pct": 100 - home_share,
        }
    return games.withColumns(
        {**per_side_columns(ca="{other}_cf", fa="{other}_ff"), **shares}
    )
