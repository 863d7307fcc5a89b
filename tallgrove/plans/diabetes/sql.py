"""DuckDB reference queries for the diabetes jobs, run against views of the input tables."""

from tallgrove.plans import sql
from tallgrove.plans.diabetes.domain import FEATURES, STORED_MODEL_NAME

PATIENT_PREVIEW = "SELECT * FROM patients ORDER BY patient_id LIMIT 5"

_BOX_STATS_CTES = """
    cells AS (
        FROM (SELECT patient_id, COLUMNS(* EXCLUDE (patient_id, care_group_id))::DOUBLE FROM patients)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (patient_id))))
        SELECT patient_id, column_name, if(isfinite(raw), raw, NULL) AS value),
    quartiles AS (
        SELECT column_name, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3, if(q3 = q1, 1, q3 - q1) AS spread
        FROM cells GROUP BY column_name),
    placed AS (
        SELECT *, (value - median) / spread AS scaled,
               value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
        FROM cells JOIN quartiles USING (column_name))"""

BOX_STATS = f"""
    WITH {_BOX_STATS_CTES}
    SELECT column_name, n, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
           max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM placed GROUP BY ALL"""

SCALED_BOX_STATS = f"""
    WITH {_BOX_STATS_CTES}
    SELECT column_name, n, quantile_cont(scaled, 0.25) AS q1, 0::DOUBLE AS median, quantile_cont(scaled, 0.75) AS q3,
           min(scaled) FILTER (inside) AS whisker_low, max(scaled) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS outliers
    FROM placed GROUP BY column_name, n"""

_SCALED_COLUMNS = ", ".join(
    f"max(scaled) FILTER (column_name = '{name}') AS {name}" for name in FEATURES
)

ROBUST_SCALED = f"WITH {_BOX_STATS_CTES} SELECT patient_id, {_SCALED_COLUMNS} FROM placed GROUP BY patient_id"

_TREE_SCORES = sql.tree_scores("patients", "patient_id", FEATURES, [STORED_MODEL_NAME])

SCORED_PATIENTS = f"SELECT patient_id, leaf_sum AS log_odds, probability, prediction FROM ({_TREE_SCORES})"

CLASSIFICATION_REPORT = f"""
    WITH tested AS (SELECT diabetes, prediction, unnest([0, 1]) AS class FROM ({_TREE_SCORES}) WHERE diabetes IN (0, 1)),
    counts AS (
        SELECT class, count(*) FILTER (diabetes = class AND prediction = class) AS hits,
               count(*) FILTER (prediction = class) AS predicted, count(*) FILTER (diabetes = class) AS support
        FROM tested GROUP BY class),
    classes AS (
        SELECT class::VARCHAR AS row_name, {sql.safe_divide("hits", "predicted")} AS p, {sql.safe_divide("hits", "support")} AS r,
               {sql.safe_divide("2 * p * r", "p + r")} AS f1, support
        FROM counts)
    SELECT row_name, p AS "precision", r AS recall, f1, support::BIGINT AS support,
           (SELECT sum(hits) / sum(support) FROM counts) AS accuracy
    FROM (FROM classes
          UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support) FROM classes
          UNION ALL SELECT 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
                           weighted_avg(f1, support), sum(support) FROM classes)"""
