"""DuckDB reference queries for the episode jobs, run against views of the input tables."""


def _build_returns_ctes(steps_source: str) -> str:
    return f"""
    steps AS (
        SELECT DISTINCT * REPLACE (if(isfinite(reward), reward, NULL) AS reward, coalesce(done, false) AS done,
                                   coalesce(truncated, false) AS truncated)
        FROM {steps_source}),
    counted AS (
        FROM steps
        QUALIFY step_no <= coalesce(min(step_no) FILTER (done OR truncated) OVER (PARTITION BY episode_id), step_no)),
    returns AS (
        SELECT episode_id, arg_min(policy_name, step_no) AS policy_name, max(step_no) AS end_step,
               count(*) AS step_count, coalesce(sum(reward), 0) AS total_reward,
               coalesce(sum(reward) FILTER (step_no < 100), 0) AS capped_reward,
               CASE WHEN bool_or(done) THEN 'done' WHEN bool_or(truncated) THEN 'truncated' ELSE 'open' END AS ending
        FROM counted GROUP BY episode_id)"""


_CARD_RETURNS_CTES = _build_returns_ctes("card_steps WHERE step_no < 100000")
_LANDER_RETURNS_CTES = _build_returns_ctes("lander_steps")
_POLICY_STATS_COLUMNS = "policy_name, count(*) AS episodes, avg(total_reward) AS mean_return, stddev_pop(total_reward) AS std_return"

CARD_RETURNS = f"""
    WITH {_CARD_RETURNS_CTES}
    SELECT episode_id, policy_name, step_count, total_reward, ending <> 'open' AS ended FROM returns"""

_STATS_VS_BASELINE = f"""
    SELECT {_POLICY_STATS_COLUMNS},
           mean_return - (SELECT avg(total_reward) FROM returns WHERE policy_name = 'random') AS gain_over_random
    FROM returns GROUP BY policy_name"""

CARD_POLICY_STATS = f"WITH {_CARD_RETURNS_CTES} {_STATS_VS_BASELINE}"

CARD_RETURN_HISTOGRAM = f"""
    WITH {_CARD_RETURNS_CTES}
    SELECT policy_name, bin_no, bin_low, bin_high,
           count(*) FILTER (total_reward >= bin_low AND total_reward < bin_high OR total_reward = 1.75 AND bin_no = 3)
               AS episodes
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS bin_no, unnest([-1.5, -0.5, 0.5, 1.25])::DOUBLE AS bin_low,
                 unnest([-0.5, 0.5, 1.25, 1.75])::DOUBLE AS bin_high FROM returns)
    GROUP BY policy_name, bin_no, bin_low, bin_high"""

CARD_TRANSITIONS = f"""
    WITH {_build_returns_ctes("card_steps")},
    placed AS (
        SELECT *, [player_sum, dealer_card, usable_ace::INT] AS state FROM counted
        WHERE player_sum IS NOT NULL AND dealer_card IS NOT NULL AND usable_ace IS NOT NULL)
    SELECT this.episode_id, this.step_no, this.state, this.action_code, this.reward, this.done,
           successor.state AS next_state
    FROM placed AS this LEFT JOIN placed AS successor
         ON successor.episode_id = this.episode_id AND successor.step_no = this.step_no::BIGINT + 1
    WHERE this.action_code IS NOT NULL AND this.reward IS NOT NULL"""

LANDER_RETURNS = f"WITH {_LANDER_RETURNS_CTES} SELECT * EXCLUDE (end_step) FROM returns"

LANDER_POLICY_STATS = f"""
    WITH {_LANDER_RETURNS_CTES}
    SELECT {_POLICY_STATS_COLUMNS}, avg((total_reward >= 200)::INT) AS success_share, mean_return > 50 AS meets_goal
    FROM returns GROUP BY policy_name"""

LANDER_CAPPED_STATS = f"WITH {_build_returns_ctes('lander_steps WHERE step_no < 100')} {_STATS_VS_BASELINE}"

FINISHED_LANDINGS = f"""
    WITH {_LANDER_RETURNS_CTES}
    SELECT episode_id, policy_name, end_step, step_count, total_reward, total_reward >= 200 AS success
    FROM returns WHERE ending <> 'open'"""
