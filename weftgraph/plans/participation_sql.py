"""Reference SQL (DuckDB dialect) for the participation graph jobs.

Views are named after the input tables. The edge and battle definitions are
written once and reused by the analytic queries.
"""

_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _int(expr: str) -> str:
    text = _strip(expr)
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS BIGINT) END")


TYPED_CONTESTS = f"""
SELECT * REPLACE ({_int('year')} AS year, {_int('attacker_size')} AS attacker_size,
                  {_int('defender_size')} AS defender_size)
FROM contests
"""

CONTEST_TYPED_READ = f"""
SELECT battle_number, name, year, attacker_size, defender_size FROM ({TYPED_CONTESTS})
"""


def _people(column: str, sep: str, etype: str, outcome: str) -> str:
    return (f"SELECT 'Person' AS src_label, {_strip('n')} AS src, '{etype}' AS type, 'Battle' AS dst_label, "
            f"name AS dst, {outcome} AS outcome, battle_number "
            f"FROM contests, unnest(string_split({column}, '{sep}')) AS t(n) WHERE length({_strip('n')}) > 0")


_DEFENDER = "CASE WHEN attacker_outcome = 'win' THEN 'loss' ELSE 'win' END"

EDGE_ASSERTIONS = f"""
SELECT 'House' AS src_label, h AS src, 'ATTACKER' AS type, 'Battle' AS dst_label, name AS dst,
       attacker_outcome AS outcome, battle_number
FROM contests, unnest([attacker_1, attacker_2, attacker_3, attacker_4]) AS t(h)
UNION ALL
SELECT 'House', h, 'DEFENDER', 'Battle', name, {_DEFENDER}, battle_number
FROM contests, unnest([defender_1, defender_2, defender_3, defender_4]) AS t(h)
UNION ALL {_people('attacker_commander', ',', 'ATTACKER_COMMANDER', 'attacker_outcome')}
UNION ALL {_people('defender_commander', ',', 'DEFENDER_COMMANDER', _DEFENDER)}
UNION ALL {_people('attacker_king', '/', 'ATTACKER_KING', 'attacker_outcome')}
UNION ALL {_people('defender_king', '/', 'DEFENDER_KING', _DEFENDER)}
UNION ALL
SELECT 'Battle', name, 'IS_IN', 'Location', coalesce(location, 'Unknown'), NULL, battle_number FROM contests
UNION ALL
SELECT 'Location', coalesce(location, 'Unknown'), 'IS_IN', 'Region', region, NULL, battle_number FROM contests
"""

PARTICIPATION_EDGES = f"""
SELECT src_label, src, type, dst_label, dst, first(outcome ORDER BY battle_number) AS outcome
FROM ({EDGE_ASSERTIONS})
WHERE src IS NOT NULL AND dst IS NOT NULL
GROUP BY src_label, src, type, dst_label, dst
"""

BATTLES = f"""
SELECT name,
       first(year ORDER BY battle_number) AS year, first(summer ORDER BY battle_number) AS summer,
       first(major_death ORDER BY battle_number) AS major_death,
       first(major_capture ORDER BY battle_number) AS major_capture,
       first(note ORDER BY battle_number) AS note, first(battle_type ORDER BY battle_number) AS battle_type,
       first(attacker_size ORDER BY battle_number) AS attacker_size,
       first(defender_size ORDER BY battle_number) AS defender_size
FROM ({TYPED_CONTESTS}) GROUP BY name
"""

NODES = f"""
SELECT src_label AS label, src AS name FROM ({PARTICIPATION_EDGES})
UNION SELECT dst_label, dst FROM ({PARTICIPATION_EDGES})
UNION SELECT 'Battle', name FROM contests
"""

ROLE_EDGES = f"""
SELECT src AS house, type, dst AS battle, outcome FROM ({PARTICIPATION_EDGES})
WHERE src_label = 'House' AND type IN ('ATTACKER', 'DEFENDER')
"""

WIN_RATIO = f"""
SELECT house, CAST(sum(CASE WHEN outcome = 'win' THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       count(DISTINCT battle) AS battles,
       sum(CASE WHEN outcome = 'win' THEN 1 ELSE 0 END) / count(DISTINCT battle) AS ratio
FROM ({ROLE_EDGES}) GROUP BY house
"""

GRAPH_LABEL_COUNTS = f"SELECT label, count(*) AS nodes FROM ({NODES}) GROUP BY label"
GRAPH_NODE_COUNT = f"SELECT count(*) AS nodes FROM ({NODES})"
GRAPH_EDGE_TYPE_COUNTS = f"SELECT type, count(*) AS edges FROM ({PARTICIPATION_EDGES}) GROUP BY type"
HOUSE_DEGREE = f"SELECT house, count(*) AS edges FROM ({ROLE_EDGES}) GROUP BY house"
HOUSE_DEGREE_ABOVE = f"SELECT * FROM ({HOUSE_DEGREE}) WHERE edges > 5"
HOUSE_DISTINCT_CONTESTS = f"SELECT house, count(DISTINCT battle) AS battles FROM ({ROLE_EDGES}) GROUP BY house"
ATTACKER_WIN_COUNTS = f"""
SELECT house, CAST(sum(CASE WHEN outcome = 'win' THEN 1 ELSE 0 END) AS BIGINT) AS wins
FROM ({ROLE_EDGES}) WHERE type = 'ATTACKER' GROUP BY house
"""
HOUSE_WIN_RATIO = WIN_RATIO
HOUSE_LEADERBOARD = f"""
SELECT CAST(row_number() OVER (ORDER BY wins DESC, ratio DESC, house) AS INTEGER) AS rank,
       house, wins, battles, ratio
FROM ({WIN_RATIO})
"""
TOP_WINNING_HOUSE = f"""
SELECT house, ratio AS win_ratio, wins FROM ({WIN_RATIO}) ORDER BY wins DESC, house LIMIT 1
"""
LARGE_CONTESTS = f"""
SELECT name, coalesce(attacker_size, 0) + coalesce(defender_size, 0) AS total FROM ({BATTLES})
WHERE coalesce(attacker_size, 0) + coalesce(defender_size, 0) > 50000
"""
CONTEST_PARTICIPANTS = f"""
SELECT house, type, battle FROM ({ROLE_EDGES})
WHERE battle IN (SELECT name FROM ({BATTLES}) WHERE battle_type = 'ambush')
"""
COMMANDER_BATTLES = f"""
SELECT src AS person, type, dst AS battle FROM ({PARTICIPATION_EDGES})
WHERE type IN ('ATTACKER_COMMANDER', 'DEFENDER_COMMANDER')
"""
_ANCHOR = f"""
SELECT house FROM ({ROLE_EDGES}) WHERE type = 'ATTACKER' GROUP BY house
ORDER BY count(*) DESC, house LIMIT 1
"""
NODE_NEIGHBORS = f"""
WITH a AS ({_ANCHOR}), e AS ({PARTICIPATION_EDGES})
SELECT a.house AS anchor, 'out' AS direction, e.type, e.dst_label AS neighbor_label, e.dst AS neighbor
FROM e JOIN a ON e.src_label = 'House' AND e.src = a.house
UNION ALL
SELECT a.house, 'in', e.type, e.src_label, e.src
FROM e JOIN a ON e.dst_label = 'House' AND e.dst = a.house
"""
_LOCATED = f"""
SELECT r.house, r.type, r.battle, e.dst AS location, r.outcome
FROM ({ROLE_EDGES}) r JOIN ({PARTICIPATION_EDGES}) e
  ON e.type = 'IS_IN' AND e.src_label = 'Battle' AND e.src = r.battle
"""
HOUSE_LOCATION_CHAIN = f"SELECT house, type, battle, location FROM ({_LOCATED})"
DISTINCT_HOUSE_LOCATIONS = f"SELECT DISTINCT house, location FROM ({_LOCATED})"
REGION_WIN_COUNTS = f"""
WITH chains AS (
    SELECT DISTINCT e.dst AS region, l.house, l.type, l.battle, l.outcome
    FROM ({_LOCATED}) l JOIN ({PARTICIPATION_EDGES}) e
      ON e.type = 'IS_IN' AND e.src_label = 'Location' AND e.src = l.location
)
SELECT region, house, count(*) AS edges,
       CAST(sum(CASE WHEN outcome = 'win' THEN 1 ELSE 0 END) AS BIGINT) AS wins
FROM chains GROUP BY region, house
"""
GRAPH_PREVIEW = f"SELECT label, name FROM ({NODES}) ORDER BY label, name LIMIT 25"
PATH_PREVIEW = f"""
SELECT src_label AS start_label, src AS start_name, type, dst_label AS end_label, dst AS end_name, true AS forward
FROM ({PARTICIPATION_EDGES})
UNION ALL SELECT dst_label, dst, type, src_label, src, false FROM ({PARTICIPATION_EDGES})
ORDER BY ALL LIMIT 25
"""
REGION_TIES = f"""
WITH c AS (
    SELECT DISTINCT l.house, l.type, l.battle, l.location, e.dst AS region
    FROM ({_LOCATED}) l JOIN ({PARTICIPATION_EDGES}) e
      ON e.type = 'IS_IN' AND e.src_label = 'Location' AND e.src = l.location
)
SELECT a.region, b.region AS other, count(*) AS matches, count(DISTINCT a.house) AS houses
FROM c a JOIN c b ON a.house = b.house
WHERE NOT (a.type = b.type AND a.battle = b.battle) AND NOT (a.battle = b.battle AND a.location = b.location)
  AND NOT (a.location = b.location AND a.region = b.region)
GROUP BY a.region, b.region
"""
GRAPH_SCHEMA_PROFILE = f"""
SELECT src_label, type, dst_label, count(*) AS edges FROM ({PARTICIPATION_EDGES})
GROUP BY src_label, type, dst_label
"""
EDGE_PROPERTY_MAPS = f"""
SELECT house, type, battle,
       CASE WHEN outcome IS NULL THEN MAP {{}}::MAP(VARCHAR, VARCHAR) ELSE MAP {{'outcome': outcome}} END AS props
FROM ({ROLE_EDGES})
WHERE battle IN (SELECT name FROM ({BATTLES}) WHERE battle_type = 'razing')
"""
PARTICIPATION_GRAPH_EDGES = PARTICIPATION_EDGES

_BATTLE_PROPS = f"""
UNPIVOT (
    SELECT CAST(year AS VARCHAR) AS year, summer, major_death, major_capture, note, battle_type,
           CAST(attacker_size AS VARCHAR) AS attacker_size, CAST(defender_size AS VARCHAR) AS defender_size
    FROM ({BATTLES})
) ON COLUMNS(*) INTO NAME property VALUE value
"""

KEYS_BY_KIND = f"""
SELECT 'node' AS kind, label AS name, 'name' AS property, count(*) AS filled FROM ({NODES}) GROUP BY label
UNION ALL
SELECT 'node', 'Battle', property, count(value) FROM ({_BATTLE_PROPS}) GROUP BY property HAVING count(value) > 0
UNION ALL
SELECT 'edge', type, 'outcome', count(outcome) FROM ({PARTICIPATION_EDGES}) GROUP BY type HAVING count(outcome) > 0
"""

PROPERTY_KEYS = f"SELECT DISTINCT property FROM ({KEYS_BY_KIND})"

REGION_YEAR_ACTIVITY = f"""
WITH b AS (
    SELECT name, first(region ORDER BY battle_number) AS region, first(year ORDER BY battle_number) AS year,
           first(attacker_outcome ORDER BY battle_number) AS attacker_outcome,
           first(attacker_size ORDER BY battle_number) AS attacker_size,
           first(defender_size ORDER BY battle_number) AS defender_size
    FROM ({TYPED_CONTESTS}) WHERE name IS NOT NULL GROUP BY name
)
SELECT region, year, count(*) AS battles,
       CAST(sum(coalesce(attacker_size, 0) + coalesce(defender_size, 0)) AS BIGINT) AS troops,
       sum(CASE WHEN attacker_outcome = 'win' THEN 1 ELSE 0 END) / count(*) AS attacker_win_share
FROM b WHERE region IS NOT NULL AND year IS NOT NULL GROUP BY region, year
"""

HOUSE_ENCOUNTERS = f"""
WITH e AS (SELECT * FROM ({PARTICIPATION_GRAPH_EDGES}) WHERE type IN ('ATTACKER', 'DEFENDER'))
SELECT a.src AS house, b.src AS other,
       count(DISTINCT a.dst) FILTER (a.type <> b.type) AS against,
       count(DISTINCT a.dst) FILTER (a.type = b.type) AS together,
       count(DISTINCT a.dst) FILTER (a.type <> b.type AND a.outcome = 'win') AS wins
FROM e a JOIN e b ON a.dst = b.dst AND (a.src <> b.src OR a.type <> b.type)
GROUP BY a.src, b.src
"""
