"""DuckDB SQL stating the final results of the streaming jobs over the whole log.

A stream that has read the whole table must end where the batch audit ends.
"""

from __future__ import annotations

from warden.operators.audit_sql import (
    APPS_CLEAN_CTE, AS_OF, CURRENT_CONNECTIONS_SQL, FULL_CTES, REMEDIATION_QUEUE_SQL, _strip, _tok,
)

LOG_DEDUP_SQL = "SELECT DISTINCT * FROM connection_log"

CONNECTION_MAP_STREAM_SQL = f"""{FULL_CTES}
SELECT connection_id, app_id, iam_product_id, connection_status, last_reviewed, reviewed_by, days_since_review,
       is_stale, app_name, owner, department, risk_range FROM map"""

REMEDIATION_FEED_SQL = REMEDIATION_QUEUE_SQL
INCREMENTAL_STATE_SQL = CURRENT_CONNECTIONS_SQL

DAILY_STATUS_COUNTS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM connection_log)
SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day,
       coalesce(upper({_strip(_tok('connection_status'))}), 'UNDOCUMENTED') AS status, count(*) AS entries
FROM e GROUP BY 1, 2"""

UNDOCUMENTED_ALERTS_SQL = f"""WITH {APPS_CLEAN_CTE},
e AS (SELECT DISTINCT * FROM connection_log),
d AS (SELECT app_id, min(department) AS department FROM apps_clean GROUP BY app_id)
SELECT e.log_seq, e.connection_id, e.app_id, coalesce(d.department, 'UNKNOWN') AS department, e.recorded_at,
       e.loaded_at
FROM e LEFT JOIN d ON d.app_id = e.app_id
WHERE {_strip(_tok('e.connection_status'))} IS NULL OR upper({_strip(_tok('e.connection_status'))}) = 'UNDOCUMENTED'"""

_NO_STATUS = f"coalesce(upper({_strip(_tok('connection_status'))}), 'UNDOCUMENTED') = 'UNDOCUMENTED'"

OVERDUE_ALERTS_SQL = f"""WITH {APPS_CLEAN_CTE},
e AS (SELECT DISTINCT log_seq, connection_id, app_id, recorded_at, {_NO_STATUS} AS undocumented FROM connection_log),
marked AS (SELECT *, lag(undocumented) OVER (PARTITION BY connection_id ORDER BY recorded_at, log_seq) AS before FROM e),
risky AS (SELECT DISTINCT app_id FROM apps_clean WHERE data_sensitivity = 'HIGH'
          AND {_strip('business_critical')} = 'Yes' AND {_strip('environment')} = 'Production'),
spells AS (
  SELECT m.log_seq, m.connection_id, m.app_id, m.recorded_at AS undocumented_since,
         CASE WHEN r.app_id IS NULL THEN 'MEDIUM' ELSE 'HIGH' END AS risk_range
  FROM marked m LEFT JOIN risky r ON r.app_id = m.app_id WHERE undocumented AND NOT coalesce(before, false)),
due AS (
  SELECT s.*, r.owner AS responsible_owner, undocumented_since + to_hours(24 * r.deadline_days) AS due_at
  FROM spells s JOIN (SELECT DISTINCT * FROM remediation_rules) r
    ON r.gap_type = 'UNDOCUMENTED_CONNECTION' AND r.risk_range = s.risk_range)
SELECT log_seq, connection_id, app_id, undocumented_since, risk_range, responsible_owner, due_at FROM due d
WHERE CAST(timezone('UTC', due_at) AS DATE) <= {AS_OF} AND NOT EXISTS (
  SELECT 1 FROM e WHERE e.connection_id = d.connection_id AND NOT e.undocumented AND e.recorded_at <= d.due_at
                    AND (e.recorded_at, e.log_seq) > (d.undocumented_since, d.log_seq))"""
