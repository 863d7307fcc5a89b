"""DuckDB reference queries used to test the corpus jobs, covering the output columns expressible in SQL."""

_LOWERCASE_SQL = "translate(coalesce({0}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_SQL.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

LICENSE_MENTIONS = f"""
    WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
    named AS (
        SELECT doc_id, place, CASE
            WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
            WHEN [word, lead(word) OVER onward, lead(word, 2) OVER onward] = ['general', 'public', 'license'] THEN 'gpl'
        END AS label
        FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place))
    SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
        min(place) AS first_word, max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN (FROM named WHERE label IS NOT NULL) USING (doc_id)
    GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_SQL.format("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
        FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n_words - 2, 1)),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    pairs AS (
        SELECT a.doc_id AS a_id, b.doc_id AS b_id, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a_id, b_id FROM pairs JOIN sizes a ON a.doc_id = a_id JOIN sizes b ON b.doc_id = b_id
        WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b_id FROM reached JOIN links ON other = a_id)
    SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""

URL_RULE_MATCHES = f"""
    WITH rules(domain, prefix) AS (
        VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')),
    parts AS (
        SELECT page_id, {_LOWERCASE_SQL.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
            coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages)
    SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY ALL"""

BENCHMARK_HITS = f"""
    WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id::varchar AS item, {_WORDS_SQL} AS words FROM benchmark),
    windows AS (
        SELECT item, least(len(words), 13) AS width,
            unnest([words[place : place + 12] FOR place IN range(1, greatest(len(words) - 11, 2))]) AS phrase
        FROM items WHERE len(words) > 0),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    stretches AS (
        SELECT doc_id, place, list(word) OVER onward AS stretch
        FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + width)) AS hit
        FROM stretches JOIN windows ON stretch[1] = phrase[1] AND stretch[:width] = phrase)
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
