"""Reference SQL (DuckDB dialect) for question routing and arguments."""

_KNOWN = ["auth-service", "user-service", "payment-service", "notification-service", "api-gateway",
          "session-service"]
_Q = "lower(coalesce(question, ''))"
_SERVICE = ("CASE " + " ".join(f"WHEN contains(lower(question), '{s}') THEN '{s}'" for s in _KNOWN) + " END")

QUESTION_KNOWN_ENTITY = f"SELECT question_id, {_SERVICE} AS service FROM questions"

_INTENT = f"""
CASE channel
  WHEN 'docs' THEN CASE
    WHEN contains({_Q}, 'blast radius') OR contains({_Q}, 'redis') THEN 'blast'
    WHEN contains({_Q}, 'most dependencies') THEN 'dependencies'
    WHEN contains({_Q}, 'incident') AND ({_SERVICE}) IS NOT NULL THEN 'incidents'
    WHEN ({_SERVICE}) IS NOT NULL THEN 'dependents'
    ELSE 'fallback' END
  WHEN 'ops' THEN CASE
    WHEN contains({_Q}, 'most critical') THEN 'critical'
    WHEN contains({_Q}, 'what fails if') THEN 'impact'
    WHEN contains({_Q}, 'error cascade') THEN 'cascade'
    WHEN contains({_Q}, 'most errors') THEN 'errors'
    WHEN contains({_Q}, 'health summary') THEN 'health'
    ELSE 'help' END
END
"""

QUESTION_INTENTS = f"SELECT question_id, channel, {_INTENT} AS intent FROM questions"

_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"

QUESTION_ARGUMENTS = f"""
WITH t AS (SELECT question_id, channel, question, {_INTENT} AS intent FROM questions)
SELECT question_id,
       CASE WHEN intent = 'impact' THEN
                coalesce(nullif(regexp_extract({_Q}, 'what fails if{_WS}+([a-z-]+)', 1), ''), 'mqtt-broker')
            WHEN channel = 'docs' THEN {_SERVICE} END AS service,
       CASE WHEN intent = 'cascade' THEN
                coalesce(upper(nullif(regexp_extract({_Q}, 'tr-[0-9]+'), '')), 'TR-001') END AS trace_id,
       CASE WHEN intent = 'fallback' THEN regexp_extract_all({_Q}, '[a-z]+-[a-z]+') ELSE [] END AS keywords
FROM t
"""
