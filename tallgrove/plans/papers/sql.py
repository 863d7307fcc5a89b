"""DuckDB reference queries for the document jobs, run against views of the input tables."""

_FILES_CTE = """
    files AS (
        SELECT paper_id, corpus_id, file_name, string_split(TRY(decode(body)), chr(12)) AS pages FROM paper_files)"""

PAGES = f"""
    WITH {_FILES_CTE}
    FROM (SELECT paper_id, generate_subscripts(pages, 1)::INT - 1 AS page_no, corpus_id, file_name,
                 unnest(pages) AS page_text FROM files)
    WHERE page_text <> ''"""

CORPUS_SIZES = f"""
    WITH {_FILES_CTE}
    SELECT corpus_id, count(pages) AS readable_files, count(*) - count(pages) AS unreadable_files,
           coalesce(sum(len(pages)), 0)::BIGINT AS page_count, readable_files >= 2 AND page_count >= 50 AS passes
    FROM files GROUP BY corpus_id"""


def _build_embedding_query(table: str, key: str, text_column: str) -> str:
    return rf"""
        WITH texts AS (
            SELECT {key}, coalesce(regexp_extract_all(lower({text_column}), '[\p{{L}}\p{{N}}]+'), []) AS tokens FROM {table}),
        parts AS (
            SELECT {key}, unnest(embedding)::DOUBLE AS part, generate_subscripts(embedding, 1) AS axis
            FROM (SELECT {key}, unnest(tokens) AS token FROM texts) JOIN word_vectors USING (token)),
        sums AS (
            SELECT {key}, max(known) AS known, list(total ORDER BY axis) AS totals, sqrt(sum(total * total)) AS norm
            FROM (SELECT {key}, axis, count(*) AS known, sum(part) AS total FROM parts GROUP BY ALL) GROUP BY {key})
        SELECT {key}, len(tokens)::INT AS token_count, coalesce(known, 0)::INT AS known_count,
               if(norm > 0, list_transform(totals, lambda total: total / norm), NULL) AS embedding
        FROM texts LEFT JOIN sums USING ({key})"""


_SQUARED_DISTANCE_EXPR = "list_sum(list_transform(a.embedding, lambda value, axis: (value - b.embedding[axis]) ** 2))"

QUESTION_VECTORS = _build_embedding_query("questions", "question_id", "question")

QUESTION_ROUTES = f"""
    WITH routes(route, description) AS (
        VALUES ('papers', 'estudio tarifa demanda precio reserva'), ('agent', 'buscar noticias web hoy reciente')),
    nearest AS (
        SELECT question_id, route, {_SQUARED_DISTANCE_EXPR} AS distance
        FROM ({QUESTION_VECTORS}) AS a JOIN ({_build_embedding_query("routes", "route", "description")}) AS b
             ON a.embedding IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY round(distance, 9), route <> 'papers') = 1)
    SELECT question_id, route, distance FROM questions LEFT JOIN nearest USING (question_id)"""
