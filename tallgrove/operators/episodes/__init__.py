"""Episode returns and offline policy learning from logged decision episodes.

A log has one row per step, with ``episode_id``, ``step_no``, ``policy_name``, ``reward``, ``done`` and
``truncated``. Steps may be duplicated, missing or out of order. An episode's counted steps are those up to
and including its first terminal (done or truncated) step.
"""
