"""Reference SQL (DuckDB dialect) for request validation, the text chain,
checksum features, threshold labels and replica counts.

Each constant states what one job returns, over views named after the input
tables. Tests run them next to the Spark jobs and compare the rows.
"""

# Outer white space as the text chain strips it: Unicode white space (ASCII
# controls, separators, U+0085) and U+001C..U+001F.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"

# Rounding to 4 places judged by the exact value of the double.
_ROUND4 = "printf('%.4f', {x})::DOUBLE"

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE')"

CHECKED_REQUESTS = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, replica, body FROM predict_requests),
typed AS (
    SELECT *, coalesce(try(json_valid(body) AND json_type(body) = 'OBJECT'), false) AS obj
    FROM r
),
member AS (
    SELECT *,
           CASE WHEN obj THEN try(json_extract(body, '$.features')) END AS raw
    FROM typed
),
judged AS (
    SELECT *,
           coalesce(obj AND json_type(raw) = 'ARRAY' AND json_array_length(raw) = 4
                    AND list_bool_and(list_transform(json_extract(raw, '$[*]'),
                                                     lambda x: json_type(x) IN {_NUMBER_TYPES})), false) AS ok
    FROM member
)
SELECT request_id, received_at, replica, ok AS accepted,
       CASE WHEN ok THEN CAST(raw AS DOUBLE[]) END AS features,
       CASE WHEN ok THEN NULL
            WHEN body IS NULL THEN 'null body'
            WHEN NOT obj THEN 'body is not a JSON object'
            WHEN raw IS NULL OR json_type(raw) = 'NULL' THEN 'missing or null features'
            ELSE 'features is not an array of 4 numbers' END AS reason
FROM judged
"""

REQUEST_VALIDATION = f"""
SELECT request_id, accepted, features, reason FROM ({CHECKED_REQUESTS})
"""

REPLICA_REQUEST_COUNTS = f"""
SELECT request_id, replica,
       row_number() OVER (PARTITION BY replica ORDER BY received_at, request_id) AS request_count
FROM ({CHECKED_REQUESTS}) WHERE accepted
"""

THRESHOLD_CLASSIFY = """
SELECT DISTINCT ON (row_id) row_id,
       CASE WHEN features IS NULL
                 OR coalesce(list_bool_or(list_transform(features, lambda v: v IS NULL OR isnan(v))), false)
            THEN NULL
            WHEN list_reduce(features, lambda a, b: a + b, 0.0) >= 0.5 THEN 'positive'
            ELSE 'negative' END AS prediction
FROM training_rows
"""


CHECKSUM_FEATURES = f"""
WITH q AS (SELECT question_id, coalesce(question, '') AS t FROM questions),
s AS (
    SELECT question_id,
           coalesce(list_sum(list_transform(range(1, length(t) + 1), lambda i: unicode(substring(t, i, 1)))), 0)
               AS seed
    FROM q
),
r AS (SELECT question_id, list_transform(range(0, 6), lambda i: ((seed + 17 * i) % 100) / 100.0) AS raw FROM s),
d AS (SELECT question_id, raw, list_reduce(raw, lambda a, b: a + b) AS total FROM r)
SELECT question_id,
       list_transform(raw, lambda v: {_ROUND4.format(x="v / CASE WHEN total = 0 THEN 1.0 ELSE total END")})
           AS features
FROM d
"""

TEXT_INFERENCE_BATCH = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM text_requests),
o AS (
    SELECT request_id, body FROM r
    WHERE coalesce(try(json_valid(body) AND json_type(body) = 'OBJECT'), false)
),
t AS (
    SELECT request_id,
           lower(regexp_replace(coalesce(CASE WHEN json_type(body, '$.text') = 'VARCHAR'
                                              THEN json_extract_string(body, '$.text')
                                              WHEN json_type(body, '$.text') = 'NULL' THEN NULL
                                              ELSE json_extract(body, '$.text')::VARCHAR END, ''),
                                '^{_WS}+|{_WS}+$', '', 'g')) AS cleaned
    FROM o
),
s AS (
    SELECT request_id, cleaned,
           coalesce(list_sum(list_transform(range(1, length(cleaned) + 1),
                                            lambda i: unicode(substring(cleaned, i, 1)))), 0) AS seed
    FROM t
),
r2 AS (SELECT *, list_transform(range(0, 6), lambda i: ((seed + 17 * i) % 100) / 100.0) AS raw FROM s),
d AS (SELECT *, list_reduce(raw, lambda a, b: a + b) AS total FROM r2),
f AS (
    SELECT request_id, cleaned,
           list_transform(raw, lambda v: {_ROUND4.format(x="v / CASE WHEN total = 0 THEN 1.0 ELSE total END")})
               AS features
    FROM d
)
SELECT request_id, cleaned, features,
       CASE WHEN list_reduce(features, lambda a, b: a + b, 0.0) >= 0.5 THEN 'positive' ELSE 'negative' END
           AS prediction
FROM f
"""
