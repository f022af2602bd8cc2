"""Operators over logged agent transitions (state, action, reward, next state).

Transitions are deduplicated by ``exp_id`` first: the log may hold the same
transition twice.  Deduplication is a hash aggregation on ``exp_id`` that
combines partially before the shuffle, so repeated ids never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.rl import (
    epsilon_after, epsilon_greedy, greedy_action, keyed_uniform, q_taken,
    td_loss, td_target,
)

# Replay memory capacity and mini-batch size of the agent.
REPLAY_CAPACITY = 10_000
BATCH_SIZE = 32

# Seeds of the two independent keyed draws: explore-or-not and which random action.
EXPLORE_SEED = 42
ACTION_SEED = 43

EXPERIENCE_KEYS = ["agent_id", "episode", "step"]


def distinct_transitions(log: DataFrame) -> DataFrame:
    """One row per ``exp_id`` (repeated log lines are identical copies)."""
    return log.dropDuplicates(["exp_id"])


def step_draw(seed: int):
    """Keyed uniform draw of a logged step: md5 of ``seed|agent_id|episode|step``."""
    return keyed_uniform(seed, *EXPERIENCE_KEYS)


def greedy_actions(transitions: DataFrame) -> DataFrame:
    """Greedy action of each transition with Q-values, and whether it was taken."""
    g = greedy_action("q_values")
    return (transitions.where(F.col("q_values").isNotNull())
            .select("exp_id", g.alias("greedy"), (g == F.col("action")).alias("agrees")))


def epsilon_greedy_actions(transitions: DataFrame, explore_seed: int = EXPLORE_SEED,
                           action_seed: int = ACTION_SEED) -> DataFrame:
    """Re-decide each step epsilon-greedily with reproducible keyed draws."""
    explore = step_draw(explore_seed) <= F.col("epsilon")
    chosen = epsilon_greedy("q_values", "epsilon", step_draw(explore_seed), step_draw(action_seed))
    return transitions.select("exp_id", explore.alias("explore"), chosen.alias("chosen"))


def epsilon_schedule_check(transitions: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Logged exploration rate of each agent episode against the decay schedule."""
    per_episode = transitions.groupBy("agent_id", "episode").agg(F.max("epsilon").alias("logged"))
    expected = epsilon_after(F.col("episode"))
    return per_episode.select("agent_id", "episode", "logged", expected.alias("expected"),
                              (F.abs(F.col("logged") - expected) <= tolerance).alias("agrees"))


def td_targets(transitions: DataFrame) -> DataFrame:
    """One-step targets bootstrapped from the Q-values logged at the next step.

    The next step is found by an equi-join on ``(agent_id, episode, step + 1)``.
    """
    cur = transitions.select("exp_id", "agent_id", "episode", "step", "reward", "done")
    nxt = (transitions.select("agent_id", "episode", (F.col("step") - 1).alias("step"),
                              F.col("q_values").alias("next_q"))
           # A step logged twice under different ids keeps one set of Q-values.
           .groupBy("agent_id", "episode", "step").agg(F.first("next_q", ignorenulls=True).alias("next_q")))
    joined = cur.join(nxt, EXPERIENCE_KEYS, "left")
    return joined.select("exp_id", td_target("reward", "next_q", "done").alias("target"))


def td_losses(transitions: DataFrame, targets: DataFrame) -> DataFrame:
    """Squared TD error of each transition averaged over the action outputs."""
    joined = (transitions.where(F.col("q_values").isNotNull())
              .select("exp_id", "q_values", "action")
              .join(targets.where(F.col("target").isNotNull()), "exp_id"))
    return joined.select("exp_id", q_taken("q_values", "action").alias("q_taken"), "target",
                         td_loss("q_values", "action", "target").alias("loss"))


def recent_transitions(transitions: DataFrame, capacity: int = REPLAY_CAPACITY) -> DataFrame:
    """Each agent's replay memory: its newest ``capacity`` transitions.

    Newest means highest (episode, step).  Only the episode that straddles the
    capacity boundary is ranked row by row: whole episodes are kept or dropped
    from per-episode counts, so the memory of a huge agent is never sorted in
    one task.
    """
    base = transitions.select("agent_id", "exp_id", "episode", "step")
    counts = base.groupBy("agent_id", "episode").agg(F.count(F.lit(1)).alias("_n"))
    newer = (Window.partitionBy("agent_id").orderBy(F.col("episode").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(newer), F.lit(0)))
    # Episodes entirely inside the memory, and the one that crosses its edge.
    kept = counts.where(F.col("_before") < capacity)
    joined = base.join(kept, ["agent_id", "episode"])
    w = Window.partitionBy("agent_id", "episode").orderBy(F.col("step").desc(), F.col("exp_id").desc())
    ranked = joined.withColumn("age", (F.col("_before") + F.row_number().over(w)).cast("long"))
    return ranked.where(F.col("age") <= capacity).select("agent_id", "exp_id", "episode", "step", "age")


def sample_transitions(transitions: DataFrame, k: int = BATCH_SIZE, seed: int = EXPLORE_SEED) -> DataFrame:
    """A reproducible uniform sample of ``k`` distinct transitions per agent.

    Each transition gets the keyed draw ``u``; the ``k`` smallest per agent win
    (ties by ``exp_id``).  Agents with fewer than ``k`` transitions give none.
    Spark ranks within each partition first, so only ``k`` rows per agent and
    partition are shuffled.
    """
    agent = Window.partitionBy("agent_id")
    ranked = (transitions.select("agent_id", "exp_id", step_draw(seed).alias("u"))
              .withColumn("_rank", F.row_number().over(agent.orderBy("u", "exp_id"))).where(F.col("_rank") <= k))
    return (ranked.withColumn("_drawn", F.count(F.lit(1)).over(agent)).where(F.col("_drawn") == k)
            .select("agent_id", "exp_id", "u"))


def learning_curve(transitions: DataFrame) -> DataFrame:
    """Per agent and episode: steps, total reward, completion and epsilon after decay."""
    return transitions.groupBy("agent_id", "episode").agg(
        F.count(F.lit(1)).alias("steps"),
        F.sum("reward").alias("total_reward"),
        F.max(F.col("done").cast("int")).cast("boolean").alias("complete"),
    ).select("agent_id", "episode", "steps", "total_reward", "complete",
             epsilon_after(F.col("episode") + 1).alias("epsilon_after"))

