"""SQL templates shared by both sides of a game. The `{own}` and `{other}` placeholders resolve to 'home' or 'away'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OPPOSITE_SIDE = {"home": "away", "away": "home"}

OPPONENT_SQL = "{other}_team"
GOALS_FOR_SQL = "{own}_score"
GOALS_AGAINST_SQL = "{other}_score"
WON_SQL = "int({own}_score > {other}_score)"
POINTS_SQL = "CASE WHEN {own}_score > {other}_score THEN 2 WHEN {own}_score = {other}_score THEN 1 ELSE 0 END"


def format_for_side(template: str, side: str) -> str:
    """Render a SQL template from the perspective of `side`."""
    return template.format(own=side, other=OPPOSITE_SIDE[side])


def per_side_columns(**templates: str) -> dict[str, Column]:
    """Build the `home_<name>` and `away_<name>` columns for each template."""
    return {
        f"{side}_{name}": F.expr(format_for_side(template, side))
        for name, template in templates.items()
        for side in OPPOSITE_SIDE
    }


def home_minus_away(**templates: str) -> dict[str, Column]:
    """Build a home-minus-away difference column for each template."""
    return {
        name: F.expr(
            f"({format_for_side(template, 'home')}) - ({format_for_side(template, 'away')})"
        )
        for name, template in templates.items()
    }


def side_column_names(*names: str) -> tuple[str, ...]:
    """Return the `home_<name>` and `away_<name>` column names for each name."""
    return tuple(f"{side}_{name}" for name in names for side in OPPOSITE_SIDE)
