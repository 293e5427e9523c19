"""Reference SQL (DuckDB dialect) for the document graph jobs.

Views are named after the input tables. Hashed embeddings have no SQL here;
tests check them against a plain Python computation instead.
"""

_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"

DOCS = """
SELECT DISTINCT ON (seq) seq, doc_id, title, coalesce(content, '') AS content, type, tags FROM kb_docs
"""

MENTIONS = f"""
SELECT unnest(regexp_extract_all(content, '[a-z]+-service')) AS service, doc_id AS incident
FROM ({DOCS}) WHERE type = 'incident'
"""

PAIRS = f"""
SELECT unnest(regexp_extract_all(content, '([a-z]+-service).+?([a-z]+-service)', 1)) AS a,
       unnest(regexp_extract_all(content, '([a-z]+-service).+?([a-z]+-service)', 2)) AS b
FROM ({DOCS})
"""

RULE_FIRES = f"""
SELECT d.seq, s.service, 'redis' AS component
FROM ({DOCS}) d, (VALUES ('auth-service'), ('session-service')) AS s(service)
WHERE d.type = 'runbook' AND contains(lower(d.content), 'redis')
"""

INCIDENT_MENTION_EDGES = f"SELECT service, incident, count(*) AS mentions FROM ({MENTIONS}) GROUP BY ALL"
COMENTION_EDGES = f"SELECT a, b, count(*) AS pairs FROM ({PAIRS}) GROUP BY ALL"
KEYWORD_RULE_EDGES = f"SELECT service, component, count(*) AS documents FROM ({RULE_FIRES}) GROUP BY ALL"
COMPONENT_USERS = f"""
SELECT component, list_sort(list(DISTINCT service)) AS services FROM ({RULE_FIRES}) GROUP BY component
"""
SERVICE_INCIDENTS = f"""
SELECT service, list_sort(list(DISTINCT incident)) AS incidents FROM ({MENTIONS}) GROUP BY service
"""

_LABEL = "CASE type WHEN 'incident' THEN 'Incident' WHEN 'runbook' THEN 'Runbook' ELSE 'Service' END"
_NAME = "coalesce(regexp_extract(kb_docs.content, '([a-z]+-service|redis|postgres)', 1), '')"
_ENTITY = f"CASE WHEN {_NAME} = '' THEN doc_id ELSE {_NAME} END"

DOCUMENT_FIRST_ENTITY = f"""
SELECT DISTINCT ON (seq) seq, doc_id, {_ENTITY} AS entity FROM kb_docs
"""

DOCUMENT_UPSERT_LAST = f"""
SELECT {_LABEL} AS label, {_ENTITY} AS name, doc_id, title FROM kb_docs
QUALIFY row_number() OVER (PARTITION BY {_LABEL}, {_ENTITY} ORDER BY seq DESC) = 1
"""

TOKEN_LISTS = """
SELECT DISTINCT ON (seq) seq, regexp_extract_all(lower(coalesce(content, '')), '[a-z0-9-]+') AS tokens
FROM kb_docs
"""

CLEAN_TEXT = f"""
SELECT DISTINCT ON (seq) seq,
       lower(regexp_replace(coalesce(content, ''), '^{_WS}+|{_WS}+$', '', 'g')) AS cleaned
FROM kb_docs
"""

_EDGES = f"""
SELECT 'Service' AS src_label, service AS src, 'AFFECTED_BY' AS type, 'Incident' AS dst_label,
       incident AS dst FROM ({MENTIONS})
UNION SELECT 'Service', service, 'USES', 'Component', component FROM ({RULE_FIRES})
UNION SELECT 'Service', a, 'COMMUNICATES_WITH', 'Service', b FROM ({PAIRS})
UNION SELECT 'Service', s, 'DEPENDS_ON', 'Service', d
      FROM (VALUES ('api-gateway', 'auth-service'), ('api-gateway', 'payment-service'),
                   ('payment-service', 'user-service')) AS t(s, d)
"""

DOCUMENT_GRAPH_EDGES = f"SELECT DISTINCT * FROM ({_EDGES})"

INGEST_STATS = f"""
WITH e AS ({DOCUMENT_GRAPH_EDGES}),
n AS (
    SELECT src_label AS label, src AS name FROM e UNION SELECT dst_label, dst FROM e
    UNION SELECT label, name FROM ({DOCUMENT_UPSERT_LAST})
)
SELECT 'docs_read' AS metric, (SELECT count(*) FROM kb_docs) AS value
UNION ALL SELECT 'docs_distinct', (SELECT count(DISTINCT seq) FROM kb_docs)
UNION ALL SELECT 'node_writes', (SELECT count(DISTINCT seq) FROM kb_docs)
UNION ALL SELECT 'nodes', (SELECT count(*) FROM n)
UNION ALL SELECT 'edge_writes', (SELECT count(*) FROM ({MENTIONS})) + (SELECT count(*) FROM ({RULE_FIRES}))
                               + (SELECT count(*) FROM ({PAIRS})) + 3
UNION ALL SELECT 'edges', (SELECT count(*) FROM e)
"""

HASHED_EMBEDDINGS = """
WITH d AS (
    SELECT DISTINCT ON (seq) seq, regexp_extract_all(lower(coalesce(content, '')), '[a-z0-9-]+') AS tokens
    FROM kb_docs
),
b AS (
    SELECT seq, list_transform(tokens, lambda t: (('0x' || substr(md5(t), 1, 8))::UBIGINT % 12)::INTEGER)
               AS buckets
    FROM d
)
SELECT seq,
       list_transform(range(0, 12), lambda i: printf('%.4f',
           len(list_filter(buckets, lambda k: k = i)) / greatest(len(buckets), 1)::DOUBLE)::DOUBLE) AS embedding
FROM b
"""
