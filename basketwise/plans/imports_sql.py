"""DuckDB SQL reference queries for the import jobs."""

_JSON_OBJECTS = """
SELECT file_name, CASE WHEN json_valid(json_text) THEN json_text END AS content
FROM prior_rec_files WHERE json_type(content) = 'OBJECT'
"""

_MEMBERS = f"""
SELECT file_name, m.id AS place, m.key, m.value, m.type
FROM ({_JSON_OBJECTS}) f, json_each(f.content) m
"""

_READABLE_FILES = f"""
SELECT file_name FROM ({_JSON_OBJECTS})
EXCEPT
SELECT file_name FROM ({_MEMBERS})
WHERE type <> 'ARRAY'
   OR NOT list_has_all(['VARCHAR', 'BIGINT', 'UBIGINT', 'NULL'], json_type(value, '$[*]'))
"""

WARM_LISTS = f"""
SELECT try_cast(key AS BIGINT) AS customer_id,
       list_filter(json_extract_string(value, '$[*]'), lambda item: item IS NOT NULL) AS items
FROM ({_MEMBERS})
WHERE file_name IN ({_READABLE_FILES}) AND regexp_full_match(key, '[0-9]{{1,18}}')
QUALIFY row_number() OVER (
    PARTITION BY try_cast(key AS BIGINT) ORDER BY file_name DESC, place DESC) = 1
"""

WARM_LIST_ROWS = f"""
SELECT customer_id, generate_subscripts(items, 1)::INT AS rank, unnest(items) AS item_id
FROM ({WARM_LISTS})
"""

UNREADABLE_LIST_FILES = rf"""
SELECT file_name,
       CASE WHEN NOT regexp_matches(coalesce(json_text, ''), '\S') THEN 'empty'
            WHEN NOT regexp_matches(json_text, '}}\s*$') THEN 'cut_off'
            ELSE 'malformed' END AS reason
FROM prior_rec_files WHERE file_name NOT IN ({_READABLE_FILES})
"""

_ACCEPTED_LINES = """
SELECT line_no, try_cast(replace(split_part(csv_text, ',', 1), '"', '') AS BIGINT) AS customer_id,
       csv_text[strpos(csv_text, ',') + 1:] AS field
FROM prior_submission
WHERE regexp_full_match(csv_text, '([0-9]{1,18}|"[0-9]{1,18}"),([^",]*|"([^"]|"")*")')
"""

LAST_RECORDS = f"""
SELECT customer_id, if(field[1] = '"', replace(field[2:-2], '""', '"'), field) AS prediction
FROM ({_ACCEPTED_LINES})
QUALIFY line_no = max(line_no) OVER (PARTITION BY customer_id)
"""

SUBMISSION_ROWS = f"""
WITH records AS (SELECT customer_id, string_split(prediction, ' ') AS pieces FROM ({LAST_RECORDS}))
SELECT * FROM (
    SELECT customer_id, generate_subscripts(pieces, 1)::INT AS rank, unnest(pieces) AS item_id
    FROM records
) WHERE item_id <> ''
"""

REJECTED_SUBMISSION_LINES = f"""
SELECT line_no, csv_text FROM prior_submission ANTI JOIN ({_ACCEPTED_LINES}) USING (line_no)
WHERE csv_text IS DISTINCT FROM 'customer_id,prediction'
"""

SUBMISSION_VALIDATION_REPORT = f"""
WITH accepted AS ({_ACCEPTED_LINES}), entries AS ({SUBMISSION_ROWS})
SELECT 'rejected_line' AS check_name, count(*) AS failed FROM ({REJECTED_SUBMISSION_LINES})
UNION ALL SELECT 'repeated_customer', count(*)
    FROM (SELECT 1 FROM accepted GROUP BY customer_id HAVING count(*) > 1)
UNION ALL SELECT 'missing_target', count(*) FROM ground_truth ANTI JOIN entries USING (customer_id)
UNION ALL SELECT 'not_a_target', count(DISTINCT customer_id)
    FROM entries ANTI JOIN ground_truth USING (customer_id)
UNION ALL SELECT 'too_many_items', count(*)
    FROM (SELECT 1 FROM entries GROUP BY customer_id HAVING count(*) > 12)
UNION ALL SELECT 'repeated_item', count(DISTINCT customer_id)
    FROM (SELECT customer_id FROM entries GROUP BY customer_id, item_id HAVING count(*) > 1)
UNION ALL SELECT 'unknown_item', count(DISTINCT customer_id)
    FROM entries ANTI JOIN item_catalog USING (item_id)
"""
