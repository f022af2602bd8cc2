"""Column expressions for trading policies and Q-learning.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Actions of the trading policies.
HOLD, BUY, SELL = 0, 1, 2
N_ACTIONS = 3

# Exploration schedule: start value, per-episode decay factor and the floor
# below which decay stops.
EPSILON_START = 1.0
EPSILON_DECAY = 0.995
EPSILON_FLOOR = 0.01

# Discount factor of the one-step Q-learning target.
GAMMA = 0.95


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_uniform(seed: int, *keys) -> Column:
    """A reproducible uniform draw in [0, 1) from a seed and row keys.

    The first 8 hex digits of ``md5('seed|key1|key2|...')`` read as an unsigned
    32-bit integer, divided by 2^32.  It depends only on the keys, never on
    partitioning or row order, and other engines can compute the same value.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[_col(k).cast("string") for k in keys])
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)


def greedy_action(q) -> Column:
    """0-based index of the largest Q-value, the lowest index on a tie.

    Null when the array is null or empty.
    """
    q = _col(q)
    return (F.array_position(q, F.array_max(q)) - 1).cast("int")


def epsilon_greedy(q, epsilon, explore_draw: Column, action_draw: Column) -> Column:
    """Random action when ``explore_draw <= epsilon``, else the greedy action."""
    explore = explore_draw <= _col(epsilon)
    random_action = F.floor(F.lit(N_ACTIONS) * action_draw).cast("int")
    return F.when(explore, random_action).otherwise(greedy_action(q))


def decay_steps(start: float = EPSILON_START, decay: float = EPSILON_DECAY,
                floor: float = EPSILON_FLOOR) -> int:
    """Number of decays after which epsilon first drops below ``floor``.

    Decay is applied while epsilon is above the floor, so epsilon settles at
    the first value under it: 919 decays with the default schedule.
    """
    return max(0, math.ceil(math.log(floor / start) / math.log(decay)))


def epsilon_after(completed_episodes, start: float = EPSILON_START,
                  decay: float = EPSILON_DECAY, floor: float = EPSILON_FLOOR) -> Column:
    """Exploration rate after ``completed_episodes`` decays, stopping at the floor."""
    k = decay_steps(start, decay, floor)
    return F.lit(start) * F.pow(F.lit(decay), F.least(_col(completed_episodes), F.lit(k)).cast("double"))


def td_target(reward, next_q, done, gamma: float = GAMMA) -> Column:
    """One-step Q-learning target.

    ``reward`` when the episode ended; otherwise ``reward + gamma * max(next_q)``
    when the next step's Q-values exist, else null.
    """
    reward, next_q, done = _col(reward), _col(next_q), _col(done)
    return (F.when(done, reward)
            .when(next_q.isNotNull(), reward + F.lit(gamma) * F.array_max(next_q)))


def q_taken(q, action) -> Column:
    """Q-value of the action taken (0-based action index)."""
    return F.try_element_at(_col(q), _col(action) + 1)


def td_loss(q, action, target) -> Column:
    """Squared TD error averaged over the action outputs.

    Only the taken action's output differs from its target, so the mean squared
    error over the outputs is ``(q[action] - target)^2 / len(q)``.
    """
    q = _col(q)
    return F.pow(q_taken(q, action) - _col(target), 2) / F.size(q)
