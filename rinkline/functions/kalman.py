"""Local-level Kalman filter. The level is initialized to the first observation and updated with each new one."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rinkline.functions.numeric import double_array

# Variances of the initial estimate, the observation noise, and the process noise (level drift between games).
INITIAL_VARIANCE = 1.0
OBSERVATION_VARIANCE = 1.0
DRIFT_VARIANCE = 0.1


def _compute_gains(num_steps: int) -> list[float]:
    gains, variance = [], INITIAL_VARIANCE
    for _ in range(num_steps):
        gains.append(variance / (variance + OBSERVATION_VARIANCE))
        variance = gains[-1] * OBSERVATION_VARIANCE + DRIFT_VARIANCE
    return gains


# The Kalman gain is independent of the data and converges to machine precision well within this many steps.
GAINS = _compute_gains(64)
STEADY_STATE_DECAY = 1 - GAINS[-1]


def warm_up_factor(num_steps: Column) -> Column:
    """Return the cumulative decay over the first `num_steps` observations, relative to the steady-state decay.

    Dividing by this factor turns the filter into a constant-decay recurrence that window functions can compute.
    """
    factors = [1.0]
    for gain in GAINS:
        factors.append(factors[-1] * (1 - gain) / STEADY_STATE_DECAY)
    return F.get(
        double_array(factors), F.least(num_steps, F.lit(len(GAINS))).cast("int")
    )


def final_levels(series: Column) -> Column:
    """Run the filter on several short series at once and return the final level of each.

    `series` holds one array of observations per game, oldest first.
    """

    def make_state(levels: Column, variance: Column) -> Column:
        return F.struct(levels.alias("levels"), variance.alias("variance"))

    def update(prior: Column, observations: Column) -> Column:
        gain = prior["variance"] / (prior["variance"] + OBSERVATION_VARIANCE)
        levels = F.zip_with(
            prior["levels"],
            observations,
            lambda level, value: level + gain * (value - level),
        )
        return make_state(levels, gain * OBSERVATION_VARIANCE + DRIFT_VARIANCE)

    initial_state = make_state(
        F.get(series, 0).cast("array<double>"), F.lit(INITIAL_VARIANCE)
    )
    return F.aggregate(series, initial_state, update, lambda state: state["levels"])
