"""DuckDB SQL stating the expected results of schedules, coverage groups, review habits and link histories.

Complete queries over views named after the source tables, at the default run
date and parameters, written independently of the DataFrame code.
"""

from __future__ import annotations

from warden.operators.audit_sql import AS_OF, FULL_CTES, _iso, _strip, _tok, base_ctes
from warden.operators.reports_sql import FIELD_SURVIVORSHIP_SQL

_REVIEWED = _iso(_tok("last_reviewed"))

REMEDIATION_SCHEDULE_SQL = f"""{FULL_CTES},
people AS (SELECT app_id, min(owner) AS owner, min(department) AS department FROM apps_clean GROUP BY app_id),
items AS (
  SELECT q.*, CASE responsible_owner WHEN 'application_owner' THEN lower({_strip("coalesce(p.owner, 'UNKNOWN')")})
                                     WHEN 'department_head' THEN coalesce(p.department, 'UNKNOWN')
                                     ELSE responsible_owner END AS assignee
  FROM queue q LEFT JOIN people p ON p.app_id = q.app_id),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY responsible_owner, assignee
                               ORDER BY prank, deadline_days, blk, k1, k2) AS position FROM items)
SELECT responsible_owner, assignee, position, gap_type, app_id, detail, priority, deadline,
       {AS_OF} + CAST((position + 9) // 10 AS INTEGER) AS planned,
       {AS_OF} + CAST((position + 9) // 10 AS INTEGER) > deadline AS late
FROM placed"""

COVERAGE_ROLLUP_SQL = f"""{FULL_CTES},
need AS (SELECT DISTINCT app_id, product_id FROM required),
lack AS (SELECT DISTINCT app_id, product_id FROM missing),
members AS (
  SELECT DISTINCT 0 AS level, NULL AS region, NULL AS department, NULL AS sub_department, app_id FROM apps_clean
  UNION SELECT 1, region, NULL, NULL, app_id FROM apps_clean
  UNION SELECT 2, region, department, NULL, app_id FROM apps_clean
  UNION SELECT 3, region, department, sub_department, app_id FROM apps_clean),
per_app AS (
  SELECT app_id, count(*) AS required, count(l.product_id) AS missing
  FROM need LEFT JOIN lack l USING (app_id, product_id) GROUP BY app_id)
SELECT level, region, department, sub_department, count(*) AS apps,
       count(*) FILTER (required > 0 AND missing = 0) AS covered_apps,
       CAST(coalesce(sum(required), 0) AS BIGINT) AS required, CAST(coalesce(sum(missing), 0) AS BIGINT) AS missing,
       100.0::DOUBLE * (sum(required) - sum(missing)) / nullif(sum(required), 0) AS coverage_pct
FROM members LEFT JOIN per_app USING (app_id) WHERE app_id IS NOT NULL GROUP BY ALL"""

UNKNOWN_APP_MATCHES_SQL = f"""{FULL_CTES},
unknown AS (SELECT app_id, count(*) AS links, upper({_strip('app_id')}) AS name FROM cur
            WHERE app_id NOT IN (SELECT app_id FROM app_inventory) GROUP BY app_id),
known AS (SELECT DISTINCT app_id, upper({_strip('app_id')}) AS name FROM app_inventory),
near AS (SELECT u.app_id AS unknown_app_id, k.app_id, links, u.name = k.name AS equal
         FROM unknown u JOIN known k ON abs(length(u.name) - length(k.name)) <= 1
         WHERE damerau_levenshtein(u.name, k.name) <= 1),
explained AS (
  SELECT n.unknown_app_id, n.app_id, count(DISTINCT c.iam_product_id) AS explained
  FROM near n JOIN cur c ON c.app_id = n.unknown_app_id
  JOIN missing m ON m.app_id = n.app_id AND m.product_id = c.iam_product_id GROUP BY ALL)
SELECT unknown_app_id, app_id, links, coalesce(explained, 0) AS explained
FROM near LEFT JOIN explained USING (unknown_app_id, app_id) WHERE equal OR explained > 0"""

REVIEW_SURVIVAL_SQL = f"""WITH reviews AS (
  SELECT DISTINCT connection_id, {_REVIEWED} AS day FROM connection_log WHERE {_REVIEWED} <= {AS_OF}),
current AS (SELECT connection_id, arg_max(iam_product_id, (recorded_at, log_seq)) AS iam_product_id
            FROM connection_log GROUP BY connection_id),
waits AS (
  SELECT iam_product_id, coalesce(lead(day) OVER w, {AS_OF}) - day AS days, lead(day) OVER w IS NOT NULL AS ended
  FROM reviews JOIN current USING (connection_id) WINDOW w AS (PARTITION BY connection_id ORDER BY day)),
steps AS (
  SELECT e.iam_product_id, e.days, count(*) AS waiting, count(*) FILTER (w.ended AND w.days = e.days) AS reviewed
  FROM (SELECT DISTINCT iam_product_id, days FROM waits WHERE ended) e
  JOIN waits w ON w.iam_product_id = e.iam_product_id AND w.days >= e.days GROUP BY e.iam_product_id, e.days)
SELECT iam_product_id, CAST(days AS INTEGER) AS days, waiting, reviewed,
       product(1 - reviewed / waiting) OVER (PARTITION BY iam_product_id ORDER BY days) AS unreviewed_share
FROM steps"""

REVIEWER_BURSTS_SQL = f"""WITH approvals AS (
  SELECT lower({_strip(_tok('reviewed_by'))}) AS reviewer, recorded_at, connection_id, app_id FROM connection_log
  WHERE upper({_strip('connection_status')}) = 'ACTIVE'),
named AS (SELECT * FROM approvals WHERE {_tok('reviewer')} IS NOT NULL AND reviewer <> 'unknown'),
marked AS (
  SELECT *, coalesce(recorded_at - lag(recorded_at) OVER (PARTITION BY reviewer ORDER BY recorded_at)
                     > INTERVAL 60 MINUTES, true) AS opens FROM named),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY reviewer ORDER BY recorded_at) AS burst FROM marked)
SELECT reviewer, min(recorded_at) AS started, max(recorded_at) AS ended, count(DISTINCT connection_id) AS links,
       count(DISTINCT app_id) AS apps
FROM numbered GROUP BY reviewer, burst HAVING links >= 5"""

STATUS_PATTERNS_SQL = f"""WITH entries AS (
  SELECT DISTINCT log_seq, connection_id, app_id, recorded_at, {_REVIEWED} AS reviewed,
         upper({_strip(_tok('connection_status'))}) AS status FROM connection_log),
decisive AS (
  SELECT *, status = 'ACTIVE' AS active, lag(status = 'ACTIVE') OVER (PARTITION BY connection_id ORDER BY recorded_at, log_seq)
         AS was_active FROM entries WHERE status IN ('ACTIVE', 'INACTIVE', 'REVOKED')),
losses AS (SELECT connection_id, recorded_at, log_seq FROM decisive WHERE was_active AND NOT active)
SELECT d.log_seq, d.connection_id, d.app_id, max(l.recorded_at) AS lost_at, d.recorded_at AS restored_at,
       coalesce(d.reviewed >= CAST(max(l.recorded_at) AT TIME ZONE 'UTC' AS DATE), false) AS reviewed_again
FROM decisive d JOIN losses l ON l.connection_id = d.connection_id
                             AND (l.recorded_at, l.log_seq) < (d.recorded_at, d.log_seq)
WHERE d.active AND NOT d.was_active GROUP BY d.log_seq, d.connection_id, d.app_id, d.recorded_at, d.reviewed"""

REVIEW_CIRCLES_SQL = f"""WITH RECURSIVE owners AS (
  SELECT app_id, lower({_strip('owner')}) AS owner FROM ({FIELD_SURVIVORSHIP_SQL}) WHERE lower({_strip('owner')}) <> 'unknown'),
reviews AS (
  SELECT DISTINCT app_id, owner, lower({_strip('reviewed_by')}) AS reviewer FROM connection_log JOIN owners USING (app_id)
  WHERE {_tok('reviewed_by')} IS NOT NULL AND lower({_strip('reviewed_by')}) NOT IN ('', 'unknown')),
checks AS (SELECT DISTINCT reviewer AS a, owner AS b FROM reviews
           WHERE reviewer IN (SELECT owner FROM reviews) AND owner IN (SELECT reviewer FROM reviews)),
leads AS (SELECT a, b FROM checks UNION SELECT l.a, c.b FROM leads l JOIN checks c ON c.a = l.b),
members AS (SELECT x.a AS person, min(x.b) AS circle, count(*) AS people
            FROM leads x JOIN leads y ON y.a = x.b AND y.b = x.a GROUP BY x.a HAVING count(*) > 1)
SELECT r.app_id, r.owner, o.circle, o.people, count(*) AS reviewers
FROM reviews r JOIN members o ON o.person = r.owner LEFT JOIN members m ON m.person = r.reviewer
GROUP BY ALL HAVING bool_and(coalesce(m.circle = o.circle, false)) AND bool_or(r.reviewer <> r.owner)"""

_VALUES = "app_id, iam_product_id, connection_status, last_reviewed, reviewed_by, notes"

CONNECTION_HISTORY_SQL = f"""WITH last_of_instant AS (
  SELECT connection_id, recorded_at, arg_max(row({_VALUES}), log_seq) AS v FROM connection_log GROUP BY connection_id, recorded_at),
starts AS (
  SELECT * FROM last_of_instant
  WINDOW w AS (PARTITION BY connection_id ORDER BY recorded_at)
  QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w)
SELECT connection_id, CAST(row_number() OVER w AS INTEGER) AS version, recorded_at AS valid_from,
       lead(recorded_at) OVER w AS valid_to, v[1] AS app_id, v[2] AS iam_product_id, v[3] AS connection_status,
       v[4] AS last_reviewed, v[5] AS reviewed_by, v[6] AS notes
FROM starts WINDOW w AS (PARTITION BY connection_id ORDER BY recorded_at)"""

_MAP = """connection_id, app_id, app_name, owner, department, environment, data_sensitivity, business_critical,
  iam_product_id, product_name, type, connection_status, last_reviewed, reviewed_by, is_stale, risk_range"""


def _map_at(day: str) -> str:
    return f"({base_ctes(f'DATE {chr(39)}{day}{chr(39)}', f'{day} 23:59:59.999999+00')} SELECT {_MAP} FROM map)"


MAP_CHANGE_FEED_SQL = f"""WITH old AS {_map_at('2026-03-02')}, new AS {_map_at('2026-03-09')}
SELECT change, count(*) AS copies, {_MAP} FROM (
  SELECT 'ADD' AS change, * FROM (SELECT * FROM new EXCEPT ALL SELECT * FROM old)
  UNION ALL SELECT 'REMOVE', * FROM (SELECT * FROM old EXCEPT ALL SELECT * FROM new)) GROUP BY ALL"""
