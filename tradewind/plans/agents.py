"""Jobs over the agents' logged transitions.

Each job takes ``(spark, root)`` and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.operators import experience as ops
from tradewind.sources.tables import read_table

DISTINCT_TRANSITIONS_SQL = """
select * from experience_log qualify row_number() over (partition by exp_id order by logged_at) = 1"""

# Keyed uniform draw of a step: first 8 hex digits of md5('seed|agent|episode|step') / 2^32.
STEP_DRAW_SQL = "(('0x' || substr(md5(concat_ws('|', '{seed}', agent_id, episode, step)), 1, 8))::bigint / 4294967296::double)"

GREEDY_SQL = "(list_position(q_values, list_max(q_values)) - 1)::int"


def transitions(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_transitions(read_table(spark, root, "experience_log"))


GREEDY_ACTION_SQL = f"""
select exp_id, {GREEDY_SQL} as greedy, {GREEDY_SQL} = action as agrees
from ({DISTINCT_TRANSITIONS_SQL}) t where q_values is not null"""


def greedy_action(spark: SparkSession, root: str) -> DataFrame:
    """Greedy action of each logged transition and whether the agent took it."""
    return ops.greedy_actions(transitions(spark, root))


EPSILON_GREEDY_SQL = f"""
select exp_id, {STEP_DRAW_SQL.format(seed=42)} <= epsilon as explore,
       case when {STEP_DRAW_SQL.format(seed=42)} <= epsilon
            then floor(3 * {STEP_DRAW_SQL.format(seed=43)})::int
            else {GREEDY_SQL} end as chosen
from ({DISTINCT_TRANSITIONS_SQL}) t"""


def epsilon_greedy_action(spark: SparkSession, root: str) -> DataFrame:
    """Each step's action re-decided epsilon-greedily with keyed random draws."""
    return ops.epsilon_greedy_actions(transitions(spark, root))


EPSILON_SCHEDULE_SQL = """
select agent_id, episode, max(epsilon) as logged, pow(0.995, least(episode, 919)) as expected,
       abs(max(epsilon) - pow(0.995, least(episode, 919))) <= 1e-9 as agrees
from experience_log group by agent_id, episode"""


def epsilon_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Logged exploration rate per agent episode against the decay schedule."""
    return ops.epsilon_schedule_check(transitions(spark, root))


TD_TARGET_SQL = f"""
with t as ({DISTINCT_TRANSITIONS_SQL}),
n as (select agent_id, episode, step - 1 as step, first(q_values) filter (where q_values is not null) as next_q
      from t group by agent_id, episode, step)
select t.exp_id,
       case when t.done then t.reward
            when n.next_q is not null then t.reward + 0.95 * list_max(n.next_q) end as target
from t left join n on n.agent_id = t.agent_id and n.episode = t.episode and n.step = t.step"""


def td_target(spark: SparkSession, root: str) -> DataFrame:
    """One-step Q-learning target of each transition from the next step's logged Q-values."""
    return ops.td_targets(transitions(spark, root))


TD_LOSS_SQL = f"""
with t as ({DISTINCT_TRANSITIONS_SQL}), g as ({TD_TARGET_SQL})
select t.exp_id, t.q_values[t.action + 1] as q_taken, g.target,
       (t.q_values[t.action + 1] - g.target) ^ 2 / len(t.q_values) as loss
from t join g on g.exp_id = t.exp_id
where t.q_values is not null and g.target is not null"""


def td_loss(spark: SparkSession, root: str) -> DataFrame:
    """Squared TD error of each transition averaged over the three action outputs."""
    trans = transitions(spark, root)
    return ops.td_losses(trans, ops.td_targets(trans))


RECENT_TRANSITIONS_SQL = f"""
select agent_id, exp_id, episode, step, age from (
  select agent_id, exp_id, episode, step,
         row_number() over (partition by agent_id order by episode desc, step desc, exp_id desc) as age
  from ({DISTINCT_TRANSITIONS_SQL}) t) s where age <= 10000"""


def recent_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Each agent's replay memory: its newest 10,000 transitions."""
    return ops.recent_transitions(transitions(spark, root))


SAMPLE_TRANSITIONS_SQL = f"""
select agent_id, exp_id, u from (
  select agent_id, exp_id, {STEP_DRAW_SQL.format(seed=42)} as u,
         count(*) over (partition by agent_id) as n
  from ({DISTINCT_TRANSITIONS_SQL}) t
  qualify row_number() over (partition by agent_id order by u, exp_id) <= 32) s
where n >= 32"""


def sample_transitions(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible uniform mini-batch of 32 transitions per agent."""
    return ops.sample_transitions(transitions(spark, root))


LEARNING_CURVE_SQL = f"""
select agent_id, episode, count(*) as steps, sum(reward) as total_reward, bool_or(done) as complete,
       pow(0.995, least(episode + 1, 919)) as epsilon_after
from ({DISTINCT_TRANSITIONS_SQL}) t group by agent_id, episode"""


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per agent episode: steps, realised profit, completion and epsilon after decay."""
    return ops.learning_curve(transitions(spark, root))
