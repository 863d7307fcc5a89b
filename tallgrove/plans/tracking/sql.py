"""DuckDB reference queries for the tracking jobs, run against views of the input tables."""


def _last(entries: str, name: str) -> str:
    return f"list_filter({entries}, lambda entry: entry.k = '{name}')[-1].v"


def _build_metric_expr(name: str) -> str:
    return f"if(isfinite({_last('metrics', name)}), {_last('metrics', name)}, NULL) AS {name}"


_RUNS_CTE = f"""
    runs AS (
        SELECT *, {_build_metric_expr("f1")}, {_build_metric_expr("accuracy")}, {_build_metric_expr("fit_seconds")},
               {_last("artifacts", "model")} AS model_path, make_timestamp(epoch_us(started_at)) AS utc_start
        FROM run_reports QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, report_id DESC) = 1)"""

CURRENT_RUNS = f"""
    WITH {_RUNS_CTE}
    SELECT run_id, report_id, experiment_id, run_name, run_status, logged_at, f1, accuracy, model_path FROM runs"""


def _build_entries_query(kind: str, text_expr: str, number_expr: str) -> str:
    return f"""
        SELECT run_id, '{kind}' AS entry_kind, entry.k AS entry_name, experiment_id,
               {text_expr}::VARCHAR AS text_value, {number_expr}::DOUBLE AS number_value
        FROM (SELECT *, unnest({kind}s) AS entry, generate_subscripts({kind}s, 1) AS place FROM runs)
        WHERE entry.k IS NOT NULL QUALIFY place = max(place) OVER (PARTITION BY run_id, entry.k)"""


RUN_ENTRIES = f"""
    WITH {_RUNS_CTE} {_build_entries_query("param", "entry.v", "NULL")}
    UNION ALL {_build_entries_query("metric", "NULL", "if(isfinite(entry.v), entry.v, NULL)")}
    UNION ALL {_build_entries_query("artifact", "entry.v", "NULL")}"""

BEST_RUNS = f"""
    WITH {_RUNS_CTE}
    SELECT experiment_id, count(*) OVER (PARTITION BY experiment_id) AS scored_runs, run_id, run_name, f1,
           {_last("params", "n_estimators")} AS n_estimators, {_last("params", "max_depth")} AS max_depth,
           {_last("params", "learning_rate")} AS learning_rate, model_path
    FROM runs WHERE f1 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY f1 DESC, run_id) = 1"""

_MONTH_COLUMNS = ", ".join(
    f"max(value) FILTER (strftime(run_date, '%Y_%m') = '{month}') AS m_{month}"
    for month in (
        "2024_10",
        "2024_11",
        "2024_12",
        "2025_01",
        "2025_02",
        "2025_03",
        "2025_04",
    )
)

METRICS_BY_MONTH = f"""
    WITH {_RUNS_CTE}
    SELECT experiment_id, run_name AS model_name, metric, {_MONTH_COLUMNS}
    FROM (SELECT *, unnest(['accuracy', 'fit_seconds']) AS metric, unnest([accuracy, fit_seconds]) AS value FROM runs)
    WHERE run_name IS NOT NULL AND run_date BETWEEN '2024-10-01' AND '2025-04-30'
    GROUP BY ALL"""

CHAMPION_HISTORY = f"""
    WITH {_RUNS_CTE},
    champions AS (
        SELECT experiment_id, run_date, run_id, run_name AS model_name, accuracy FROM runs
        WHERE run_name IS NOT NULL AND run_date IS NOT NULL AND accuracy IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY experiment_id, run_date ORDER BY accuracy DESC, run_name, run_id) = 1)
    SELECT *, lag(model_name) OVER in_time AS previous_model, lag(accuracy) OVER in_time AS previous_accuracy
    FROM champions WINDOW in_time AS (PARTITION BY experiment_id ORDER BY run_date)"""

RUN_NAMES = f"""
    WITH {_RUNS_CTE}
    SELECT run_id, strftime(min(utc_start) OVER (PARTITION BY experiment_id), '%Y%m%d_%H%M%S') AS experiment_name,
           'trial_' || (row_number() OVER (PARTITION BY experiment_id ORDER BY started_at, run_id) - 1) AS trial_name,
           'data/' || coalesce(run_date, utc_start::DATE) || '/models/' || run_name || '_'
               || strftime(utc_start, '%H%M%S') AS model_location
    FROM runs"""

SPLIT_IMPORTANCE = """
    SELECT model_name, feature, count(*) AS weight, avg(gain) AS mean_gain, avg(cover) AS mean_cover,
           coalesce(sum(gain) / nullif(sum(sum(gain)) OVER (PARTITION BY model_name), 0), 0) AS gain_share
    FROM tree_nodes WHERE left_no <> -1 GROUP BY model_name, feature"""

TOP_FEATURES = f"""
    SELECT model_name, method,
           row_number() OVER (PARTITION BY model_name, method ORDER BY round(score, 9) DESC, feature)::INT AS rank_no,
           feature, score
    FROM (SELECT *, unnest(['weight', 'gain', 'cover']) AS method, unnest([weight, mean_gain, mean_cover]) AS score
          FROM ({SPLIT_IMPORTANCE}))
    QUALIFY rank_no <= 5"""
