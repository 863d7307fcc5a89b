"""DuckDB reference queries that compute the expected hiring job results from views of the input tables."""

from tallgrove.plans import sql
from tallgrove.plans.hiring.domain import (
    APPLICANT_ROLES,
    CATEGORICAL_FEATURES,
    CSV_COLUMNS,
    CSV_FIELDS,
    FEATURE_FIELDS,
    NUMERIC_FEATURES,
    STORED_FOREST_NAME,
    STORED_MODEL_NAMES,
)

_CELLS_CTES = f"""
    files AS (
        SELECT *, list_filter(regexp_split_to_array(body, '\\r?\\n'), lambda line: line <> '') AS lines
        FROM hiring_files WHERE feed IN ('data_1', 'data_2')),
    lines AS (
        SELECT file_id, feed, delivered_at, line_no::INT AS line_no,
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells,
               len(regexp_extract_all(line, '"')) % 2 = 0
                   AND len(cells) = first(len(cells)) OVER (PARTITION BY file_id ORDER BY line_no) AS fits
        FROM (SELECT file_id, feed, delivered_at, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
              FROM files)),
    unquoted AS (
        SELECT file_id, line_no, column_no, if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell) AS cell
        FROM (SELECT file_id, line_no, unnest(cells) AS cell, generate_subscripts(cells, 1)::INT - 1 AS column_no
              FROM lines WHERE fits)),
    cells AS (
        SELECT file_id, line_no, column_no,
               first(cell) OVER (PARTITION BY file_id, column_no ORDER BY line_no) AS column_name,
               if(trim(cell, ' ') IN ('', 'NA', 'NaN'), NULL, trim(cell, ' ')) AS text,
               {sql.parse_decimal("cell")} AS number
        FROM unquoted)"""

_LOADED_CTES = f"""{_CELLS_CTES},
    matched AS (
        SELECT file_id, line_no, map(list(column_name), list(number)) AS numbers,
               bool_or(text IS NOT NULL AND (number IS NULL
                   OR column_name IN {[field.name for field in CSV_FIELDS if field.whole]}
                      AND TRY_CAST(number AS INT) IS DISTINCT FROM number)) AS has_bad_value
        FROM (FROM cells WHERE column_name IN {[field.name for field in CSV_FIELDS]}
              QUALIFY column_no = min(column_no) OVER (PARTITION BY file_id, column_name))
        GROUP BY ALL),
    loaded AS (
        SELECT file_id, line_no, feed, delivered_at,
               CASE WHEN NOT fits THEN 'bad_width' WHEN has_bad_value THEN 'bad_value' ELSE 'ok' END AS line_status,
               {", ".join(
                   f"if(line_status = 'ok', numbers['{field.name}'], NULL)::{'INT' if field.whole else 'DOUBLE'}"
                   f" AS {field.column}"
                   for field in CSV_FIELDS
               )}
        FROM lines LEFT JOIN matched USING (file_id, line_no) WHERE line_no > 0)"""

LOADED_LINES = f"WITH {_LOADED_CTES} SELECT * EXCLUDE (delivered_at) FROM loaded"

INGESTED_LINES = f"""
    WITH {_LOADED_CTES}
    SELECT file_id, line_no, feed, make_timestamp(epoch_us(delivered_at))::DATE AS delivered_on,
           {", ".join(CSV_COLUMNS)}
    FROM loaded WHERE line_status = 'ok'"""

INFERRED_TYPES = f"""
    WITH {_CELLS_CTES}
    SELECT file_id, column_no, column_name,
           ['bigint', 'double', 'string'][max(CASE
               WHEN regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL THEN 1
               WHEN number IS NOT NULL THEN 2 WHEN text IS NOT NULL THEN 3 END) FILTER (line_no > 0)] AS inferred_type,
           count(text) FILTER (line_no > 0) AS filled_values,
           count(*) FILTER (line_no > 0 AND text IS NULL) AS missing_values
    FROM cells GROUP BY file_id, column_no, column_name"""

MERGED_COUNTS = f"""
    WITH {_LOADED_CTES},
    runs AS (
        SELECT day::DATE AS ds, unnest(if(day < '2024-11-01', ['data_1'], ['data_1', 'data_2'])) AS feed,
               epoch_us(day + INTERVAL 15 HOUR) AS deadline
        FROM generate_series(TIMESTAMP '2024-10-05', TIMESTAMP '2025-04-05', INTERVAL 1 MONTH) AS days(day))
    SELECT ds, runs.feed, count(DISTINCT files.file_id) AS files,
           count(*) FILTER (line_status = 'ok') AS merged_rows, count(*) FILTER (line_status <> 'ok') AS rejected_rows,
           count(*) FILTER (hiring_decision = 1) AS hired_rows
    FROM runs LEFT JOIN files ON files.feed = runs.feed AND epoch_us(files.delivered_at) <= deadline
              LEFT JOIN loaded ON loaded.file_id = files.file_id
    GROUP BY ALL"""

_UPLOADED_CTES = f"""
    uploads AS (
        SELECT file_id, json_extract(if(json_valid(body), body, 'null'), '$[*]') AS records,
               json_type(if(json_valid(body), body, 'null')) = 'ARRAY'
                   AND len(list_filter(records, lambda record: json_type(record) <> 'OBJECT')) = 0 AS readable
        FROM hiring_files WHERE feed = 'uploads'),
    objects AS (
        SELECT file_id, generate_subscripts(records, 1)::INT - 1 AS record_no, unnest(records) AS record
        FROM uploads WHERE readable),
    numbers AS ({sql.extract_json_numbers(
        "objects", "file_id, record_no", [field.name for field in FEATURE_FIELDS], CSV_COLUMNS
    )}),
    uploaded AS (
        FROM (SELECT file_id, record_no, true AS readable FROM objects
              UNION ALL SELECT file_id, -1, false FROM uploads WHERE NOT readable)
        LEFT JOIN numbers USING (file_id, record_no))"""

_DECISION_EXPR = "CASE WHEN probability >= 0.4 THEN 'Contratado' WHEN probability < 0.4 THEN 'No contratado' END"

UPLOADED_RECORDS = f"WITH {_UPLOADED_CTES} FROM uploaded"

UPLOAD_DECISIONS = f"""
    WITH {_UPLOADED_CTES},
    complete AS (FROM uploaded WHERE {sql.all_finite(APPLICANT_ROLES.features)}),
    scored AS ({sql.tree_scores("complete", "file_id, record_no", APPLICANT_ROLES.features, [STORED_FOREST_NAME])})
    SELECT file_id, record_no, probability, {_DECISION_EXPR} AS decision,
           '{{"Predicción":"' || decision || '"}}' AS response
    FROM uploaded LEFT JOIN scored USING (file_id, record_no) WHERE uploaded.readable"""

CLASS_BALANCE = """
    WITH classes AS (
        SELECT hiring_decision, count(*) AS size, sum(count(*)) OVER () AS total, (total + 4) // 5 AS wanted
        FROM applicants WHERE hiring_decision IN (0, 1) GROUP BY hiring_decision),
    quotas AS (
        SELECT hiring_decision, size, size * wanted // total
               + (row_number() OVER (ORDER BY size * wanted % total DESC, hiring_decision)
                  <= wanted - sum(size * wanted // total) OVER ())::INT AS quota
        FROM classes),
    sets AS (
        SELECT 'test' AS split_name, hiring_decision, quota::BIGINT AS row_count FROM quotas
        UNION ALL SELECT 'train', hiring_decision, (size - quota)::BIGINT FROM quotas)
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY split_name) AS class_share FROM sets WHERE row_count > 0"""

BALANCED_WEIGHTS = """
    SELECT application_id, hiring_decision,
           count(*) OVER () / (count(DISTINCT hiring_decision) OVER () * count(*) OVER (PARTITION BY hiring_decision))
               AS row_weight
    FROM applicants WHERE hiring_decision IN (0, 1)"""


def _build_standardize_expr(column: str, fit_condition: str) -> str:
    value_expr = f"if(isfinite({column}::DOUBLE), {column}::DOUBLE, NULL)"
    fit_expr = f"if({fit_condition}, {value_expr}, NULL)"
    return f"({value_expr} - avg({fit_expr}) OVER ()) / coalesce(nullif(stddev_pop({fit_expr}) OVER (), 0), 1)"


def _codes(from_clause: str) -> str:
    agg_exprs = [
        f"coalesce(list_sort(list_distinct(list({name}))), []) AS {name}_codes"
        for name in CATEGORICAL_FEATURES
    ]
    return f"(SELECT {', '.join(agg_exprs)} FROM {from_clause})"


_ONE_HOT_EXPR = " || ".join(
    f"list_transform({name}_codes, lambda code: (code IS NOT DISTINCT FROM {name})::INT)"
    for name in CATEGORICAL_FEATURES
)

STANDARD_SCALED = f"""
    SELECT application_id, {", ".join(f"{_build_standardize_expr(name, 'is_older')} AS {name}" for name in NUMERIC_FEATURES)}
    FROM (SELECT *, batch_name = 'data_1' AS is_older FROM applicants)"""

ONE_HOT = f"""
    SELECT application_id, {_ONE_HOT_EXPR} AS indicators,
           {" || ".join(f"if(list_contains({name}_codes, {name}), ['{name}_' || {name}], [])" for name in CATEGORICAL_FEATURES)}
               AS active_names
    FROM applicants, {_codes("applicants WHERE batch_name = 'data_1'")}"""

FEATURE_MATRIX = f"""
    WITH complete AS (
        SELECT *, coalesce(batch_name = 'data_1' AND hiring_decision IN (0, 1), false) AS is_training
        FROM applicants WHERE {sql.all_finite(APPLICANT_ROLES.features)})
    SELECT application_id, is_training,
           [{", ".join(_build_standardize_expr(name, "is_training") for name in NUMERIC_FEATURES)}] || {_ONE_HOT_EXPR} AS features,
           hiring_decision
    FROM complete, {_codes("complete WHERE is_training")}"""

_SCORED_CTES = f"""
    scored AS ({sql.tree_scores("applicants", "application_id", APPLICANT_ROLES.features, STORED_MODEL_NAMES)}),
    tested AS (FROM scored WHERE hiring_decision IN (0, 1)),
    standings AS (
        SELECT model_name, count(*) AS row_count, count(*) FILTER (prediction = hiring_decision) AS correct_rows,
               correct_rows / row_count AS accuracy,
               row_number() OVER (ORDER BY correct_rows DESC, model_name) = 1 AS is_best
        FROM tested GROUP BY model_name)"""

MODEL_LEADERBOARD = f"WITH {_SCORED_CTES} FROM standings"

MODEL_METRICS = f"""
    WITH {_SCORED_CTES}
    SELECT model_name, batch_name, row_count, {sql.ACCURACY} AS accuracy, {sql.F1} AS f1, mean_probability
    FROM (SELECT model_name, batch_name, count(*) AS row_count, avg(probability) AS mean_probability,
                 {sql.confusion_counts("prediction = 1", "hiring_decision")}
          FROM tested GROUP BY ALL)"""

THRESHOLD_SWEEP = f"""
    WITH {_SCORED_CTES}
    SELECT model_name, cutoff_percent, tp + fp AS predicted_hired, {sql.safe_divide("tp", "tp + fp")} AS "precision",
           {sql.safe_divide("tp", "tp + fn")} AS recall, {sql.F1} AS f1, {sql.ACCURACY} AS accuracy
    FROM (SELECT model_name, cutoff_percent,
                 {sql.confusion_counts("probability >= cutoff_percent / 100", "hiring_decision")}
          FROM (SELECT *, unnest(range(5, 100, 5))::INT AS cutoff_percent FROM tested) GROUP BY ALL)"""

PENDING_DECISIONS = f"""
    WITH {_SCORED_CTES}
    SELECT application_id, model_name, probability, {_DECISION_EXPR} AS decision
    FROM scored JOIN standings USING (model_name) WHERE is_best AND hiring_decision IS NULL"""
