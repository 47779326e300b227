"""Game table cleaning, and reshaping between wide (one row per game) and long (one row per side) formats."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkline.functions.calendar import (
    weekday_and_month_names,
    season_label,
    tournament_stage,
)
from rinkline.functions.sides import (
    side_column_names,
    format_for_side,
    per_side_columns,
)
from rinkline.operators.packing import shuffle_with_packed_integers
from rinkline.operators.skew import fits_broadcast, lookup, salted_lookup
from rinkline.sources.schemas import (
    COACH_COLUMNS,
    DOUBLE,
    GAME_NUMERIC_COLUMNS,
    GAMES_SCHEMA,
    OFFICIAL_COLUMNS,
    SIDES,
    UNKNOWN,
)

REGULATION_MINUTES = 60.0
TEAM_CODE_COLUMNS = side_column_names("team", "abbrev")


def resolve_team_aliases(
    df: DataFrame, aliases: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace former team codes, non-recursively. An alias with no new code marks a guest team and maps to null."""
    for name in columns:
        replacements = aliases.selectExpr(
            f"old_code AS {name}", "new_code AS _new_code", "true AS _is_alias"
        )
        df = lookup(df, replacements, [name])
        df = df.withColumn(name, F.expr(f"if(_is_alias, _new_code, {name})")).drop(
            "_new_code", "_is_alias"
        )
    return df


def filter_known_games(
    games: DataFrame, teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Filter to games between two listed teams, with aliases resolved to current team codes.

    Aliases and teams are first combined into one lookup table of valid codes, so games are joined once per side.
    """
    if not fits_broadcast(teams.select("team"), aliases):
        return (
            with_load_status(games, teams, aliases, side_column_names("team"))
            .filter("status = 'kept'")
            .drop("status")
        )
    listed_teams = teams.select("team")
    alias_codes = aliases.selectExpr("old_code AS code", "new_code AS team")
    unchanged_codes = listed_teams.withColumn("code", F.col("team")).join(
        alias_codes, "code", "left_anti"
    )
    code_lookup = F.broadcast(
        unchanged_codes.unionByName(alias_codes.join(listed_teams, "team", "left_semi"))
    )
    for name in side_column_names("team"):
        games = (
            games.join(code_lookup.withColumnRenamed("code", name), name)
            .drop(name)
            .withColumnRenamed("team", name)
        )
    return games


def filter_played_games(known_games: DataFrame) -> DataFrame:
    """Filter to games with a date, both scores and two distinct teams, and add the pair key, season and total goals."""
    played = known_games.filter(
        "game_date IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team <> away_team"
    )
    return played.withColumns(
        {
            **pair_key_columns(),
            "season": season_label("game_date"),
            "total_goals": F.expr("home_score + away_score"),
        }
    )


def pair_key_columns(
    first_col: str = "home_team", second_col: str = "away_team"
) -> dict[str, Column]:
    """Return the canonical pair key: both teams in sorted order, regardless of which is at home."""
    return {
        "team_a": F.least(first_col, second_col),
        "team_b": F.greatest(first_col, second_col),
    }


def with_load_status(
    games: DataFrame,
    teams: DataFrame,
    aliases: DataFrame,
    columns: Sequence[str] = TEAM_CODE_COLUMNS,
) -> DataFrame:
    """Resolve team aliases in `columns` and add a load `status` to every game: 'kept' or the rejection reason.

    If the code lookup can be broadcast, this is a single scan with no shuffle. Otherwise, only the code columns go
    through a salted join, and the remaining columns are joined back once.
    """
    listed_teams = teams.selectExpr("team", "true AS is_listed")
    alias_codes = aliases.selectExpr("old_code AS code", "new_code AS team").join(
        listed_teams, "team", "left"
    )
    code_lookup = (
        listed_teams.withColumn("code", F.col("team"))
        .join(alias_codes, "code", "left_anti")
        .unionByName(alias_codes)
    )
    code_lookup = code_lookup.selectExpr("code", "struct(team, is_listed) AS entry")
    if fits_broadcast(listed_teams, aliases):
        joined = games
        for name in columns:
            joined = joined.join(
                F.broadcast(code_lookup.toDF(name, f"_{name}")), name, "left"
            )
    else:
        exploded_codes = games.select(
            "game_id", F.posexplode(F.array(*columns)).alias("slot", "code")
        )
        pivot_exprs = (
            F.expr(f"max(if(slot = {slot}, entry, NULL)) AS _{name}")
            for slot, name in enumerate(columns)
        )
        narrow_df = (
            salted_lookup(exploded_codes, code_lookup, ["code"], "game_id")
            .groupBy("game_id")
            .agg(*pivot_exprs)
        )
        joined = join_remaining_columns(narrow_df, games)
    resolved_exprs = {
        name: f"if(_{name} IS NULL, {name}, _{name}.team)" for name in columns
    }
    status_sql = f"""CASE WHEN _home_team.is_listed AND _away_team.is_listed THEN 'kept'
        WHEN {resolved_exprs["home_team"]} IS NULL OR {resolved_exprs["away_team"]} IS NULL THEN 'no_team'
        ELSE 'unknown_team' END AS status"""
    return joined.selectExpr(
        *(f"{resolved_exprs.get(name, name)} AS {name}" for name in games.columns),
        status_sql,
    )


def join_feature_groups(*feature_groups: DataFrame) -> DataFrame:
    """Left-join DataFrames covering the same games on `game_id`. Duplicate columns keep their first occurrence."""

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        duplicate_cols = set(left.columns) & set(right.columns) - {"game_id"}
        return left.join(right.drop(*duplicate_cols).hint("merge"), "game_id", "left")

    return reduce(join, feature_groups)


def join_remaining_columns(narrow_df: DataFrame, games: DataFrame) -> DataFrame:
    """Join back the columns of `games` that are missing from `narrow_df`.

    Carrying 125 columns through a chain of joins would copy them at every step, and also shuffle them once the
    teams table is too large to broadcast. Jobs work on a few columns instead and join the rest back once. Both
    inputs grow with the number of games and are far larger than their size on disk, so neither should be broadcast.
    """
    remaining_df = games.drop(*set(narrow_df.columns) - {"game_id"})
    return shuffle_with_packed_integers(
        remaining_df, lambda df: df.hint("merge").join(narrow_df, "game_id")
    )


def with_base_columns(games: DataFrame) -> DataFrame:
    """Add calendar columns, total goals, per-side skater totals and per-minute rates."""
    skater_totals = {
        f"{name}_sum": f"{{own}}_forwards_{name} + {{own}}_defense_{name}"
        for name in ("shifts", "giveaways", "takeaways")
    }
    games = games.fillna(REGULATION_MINUTES, "game_duration").withColumns(
        {
            "season": season_label("game_date"),
            **weekday_and_month_names("game_date"),
            "total_goals": F.expr("home_score + away_score"),
            **per_side_columns(**skater_totals),
        }
    )
    rate_source_cols = {
        "hits": "hits",
        "sog": "sog",
        "pim": "pim",
        "shifts": "shifts_sum",
    }
    return games.withColumns(
        {
            f"{name}_per_minute": F.expr(
                f"try_divide(home_{source_col} + away_{source_col}, game_duration)"
            )
            for name, source_col in rate_source_cols.items()
        }
    )


def with_tournament_stage(games: DataFrame) -> DataFrame:
    """Add each game's `tournament_stage`."""
    return games.withColumn(
        "tournament_stage", tournament_stage("game_date", F.col("game_type"))
    )


def fill_missing_officials(games: DataFrame) -> DataFrame:
    """Replace missing officials (null, or the string 'nan' in some exports) with 'Unknown'."""
    return games.withColumns(
        {
            name: F.expr(f"coalesce(nullif({name}, 'nan'), '{UNKNOWN}')")
            for name in OFFICIAL_COLUMNS
        }
    )


def fill_missing_values(games: DataFrame) -> DataFrame:
    """Fill missing numeric values and officials before training. Other string columns are unchanged."""
    return (
        fill_missing_officials(games)
        .fillna(REGULATION_MINUTES, "game_duration")
        .fillna(0)
    )


def missing_numeric_count() -> Column:
    """Count a game's numeric columns that are null or NaN."""
    value_exprs = (
        f"nanvl({name}, NULL)" if GAMES_SCHEMA[name].dataType == DOUBLE else name
        for name in GAME_NUMERIC_COLUMNS
    )
    return F.expr(
        f"{len(GAME_NUMERIC_COLUMNS)} - size(array_compact(array({', '.join(value_exprs)})))"
    )


def is_trainable() -> Column:
    """Check that all categorical columns that cannot be imputed are non-null."""
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in ("venue", *COACH_COLUMNS, "game_time")
        )
    )


def unpivot_sides(games: DataFrame, *shared: str, **templates: str) -> DataFrame:
    """Unpivot to two rows per game in one scan: `shared` columns, `side`, `team` and each SQL template for that side."""
    templates = {"side": "'{own}'", "team": "{own}_team", **templates}
    stack_args = ", ".join(
        format_for_side(template, side)
        for side in SIDES
        for template in templates.values()
    )
    return games.selectExpr(
        *shared, f"stack(2, {stack_args}) AS ({', '.join(templates)})"
    )


def pivot_sides(
    sides: DataFrame, shared: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Invert `unpivot_sides`: return one row per game with `home_<name>` and `away_<name>` for each of `value_cols`."""
    pivot_exprs = (
        f"max(if(side = '{side}', {name}, NULL)) AS {side}_{name}"
        for name in value_cols
        for side in SIDES
    )
    return sides.groupBy(*shared).agg(*map(F.expr, pivot_exprs))
