"""DuckDB reference queries for the water jobs, run against views of the input tables."""

from tallgrove.plans import sql
from tallgrove.plans.water.domain import FIELD_NAMES, MEASUREMENTS, STORED_MODEL

_VALID_SAMPLES_CTE = f"""
    usable AS (SELECT DISTINCT * FROM water_samples WHERE potability IN (0, 1) AND {sql.all_finite(MEASUREMENTS)})"""

TRAINING_MATRIX = f"WITH {_VALID_SAMPLES_CTE} SELECT sample_id, [{', '.join(MEASUREMENTS)}] AS features, potability FROM usable"

MONTHLY_CONFUSION = f"""
    WITH {_VALID_SAMPLES_CTE}, scored AS ({sql.tree_scores("usable", "sample_id", MEASUREMENTS, [STORED_MODEL])})
    SELECT *, {sql.ACCURACY} AS accuracy, {sql.F1} AS f1
    FROM (SELECT date_trunc('month', make_timestamp(epoch_us(sampled_at)))::DATE AS sample_month,
                 {sql.confusion_counts("prediction = 1", "potability")}
          FROM scored GROUP BY ALL)"""

_INVALID_FIELD_EXPRS = ", ".join(
    f"if({column} IS NULL, '{name}', NULL)"
    for name, column in zip(FIELD_NAMES, MEASUREMENTS)
)

_VALIDATION_CTES = f"""
    requests AS (SELECT DISTINCT * FROM water_requests),
    objects AS (
        SELECT request_id, body AS record FROM requests WHERE json_type(if(json_valid(body), body, 'null')) = 'OBJECT'),
    numbers AS ({sql.extract_json_numbers("objects", "request_id", FIELD_NAMES, MEASUREMENTS)}),
    reasons AS (
        SELECT *, if(record IS NULL, 'malformed', nullif(concat_ws(',', {_INVALID_FIELD_EXPRS}), '')) AS reason
        FROM requests LEFT JOIN objects USING (request_id) LEFT JOIN numbers USING (request_id)),
    valid AS (SELECT request_id, {", ".join(MEASUREMENTS)} FROM reasons WHERE reason IS NULL),
    scored AS (
        SELECT reasons.*, probability, prediction
        FROM reasons LEFT JOIN ({sql.tree_scores("valid", "request_id", MEASUREMENTS, [STORED_MODEL])})
             USING (request_id))"""

VALIDATED_REQUESTS_QUERY = f"""
    WITH {_VALIDATION_CTES}
    FROM (SELECT request_id, reason IS NULL AS is_valid, reason FROM reasons) LEFT JOIN valid USING (request_id)"""

SCORED_REQUESTS_QUERY = f"""
    WITH {_VALIDATION_CTES}
    SELECT request_id, sensor_id, probability, prediction, '{{"potabilidad":' || prediction || '}}' AS response, reason
    FROM scored"""

ALERTS_QUERY = f"WITH {_VALIDATION_CTES} SELECT request_id, sensor_id, received_at, probability FROM scored WHERE prediction = 0"

DAILY_SENSOR_STATS_QUERY = f"""
    WITH {_VALIDATION_CTES}
    SELECT sensor_id, make_timestamp(epoch_us(coalesce(sent_at, received_at)))::DATE AS reading_day,
           count(*) AS requests, count(reason) AS rejected, count(*) FILTER (prediction = 0) AS unsafe,
           avg(probability) AS mean_probability
    FROM scored GROUP BY ALL"""
