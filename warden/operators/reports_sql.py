"""DuckDB SQL stating the expected results of the report, quality, field and history queries.

Built on the shared CTEs of warden.operators.audit_sql; run date 2026-03-09.
"""

from __future__ import annotations

from warden.operators.audit_sql import (
    APPS_CLEAN_CTE, AS_OF, CURRENT_CTE, FULL_CTES, _WS, _iso, _strip, _tok, all_ctes,
)

_KEYS6 = "app_id, app_name, department, data_sensitivity, business_critical, owner"

LOAD_SOURCES_SQL = """
SELECT 'app_inventory' AS source, count(*) AS row_count FROM app_inventory
UNION ALL SELECT 'iam_products', count(*) FROM iam_products
UNION ALL SELECT 'connection_log', count(*) FROM connection_log"""

_ISO_RE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)'"
PARSE_MIXED_DATES_SQL = f"""
WITH raw AS (
  SELECT DISTINCT 'last_updated' AS col, last_updated AS raw FROM app_inventory WHERE last_updated IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'last_reviewed' AS col, last_reviewed AS raw FROM connection_log WHERE last_reviewed IS NOT NULL),
p AS (SELECT col, raw, {_strip('raw')} AS s FROM raw),
q AS (
  SELECT col, raw,
    CASE WHEN regexp_matches(s, {_ISO_RE}) THEN try_cast(substr(s, 1, 10) AS DATE) END AS d1,
    CASE WHEN regexp_matches(s, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$')
         THEN CAST(try_strptime(s, '%Y/%m/%d') AS DATE) END AS d2,
    CASE WHEN regexp_matches(s, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
         THEN CAST(try_strptime(s, '%m/%d/%Y') AS DATE) END AS d_mdy,
    CASE WHEN regexp_matches(s, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
         THEN CAST(try_strptime(s, '%d/%m/%Y') AS DATE) END AS d_dmy
  FROM p),
r AS (SELECT col, raw, d1, d2, CASE WHEN col = 'last_updated' THEN d_mdy ELSE d_dmy END AS d3 FROM q)
SELECT col AS "column", raw, coalesce(d1, d2, d3) AS parsed,
  CASE WHEN d1 IS NOT NULL THEN 'YYYY-MM-DD' WHEN d2 IS NOT NULL THEN 'YYYY/MM/DD'
       WHEN d3 IS NOT NULL THEN CASE WHEN col = 'last_updated' THEN 'MM/DD/YYYY' ELSE 'DD/MM/YYYY' END END AS format
FROM r"""

ORPHAN_CONNECTIONS_SQL = f"""WITH {CURRENT_CTE}
SELECT * FROM (
  SELECT connection_id, app_id, iam_product_id,
    NOT EXISTS (SELECT 1 FROM app_inventory a WHERE a.app_id = c.app_id) AS unknown_app,
    NOT EXISTS (SELECT 1 FROM iam_products p WHERE p.product_id = c.iam_product_id) AS unknown_product
  FROM cur c) WHERE unknown_app OR unknown_product"""

DUPLICATE_CONNECTION_PAIRS_SQL = f"""WITH {CURRENT_CTE}
SELECT app_id, iam_product_id, count(DISTINCT connection_id) AS links, min(connection_id) AS first_connection_id,
       count(CASE WHEN upper({_strip('connection_status')}) = 'ACTIVE' THEN 1 END) AS active_links
FROM cur GROUP BY app_id, iam_product_id HAVING count(DISTINCT connection_id) >= 2"""

LATE_LOG_ENTRIES_SQL = """
WITH e AS (SELECT DISTINCT log_seq, connection_id, recorded_at, loaded_at FROM connection_log),
w AS (SELECT *, min(loaded_at) OVER (PARTITION BY connection_id ORDER BY recorded_at, log_seq
                                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later FROM e)
SELECT log_seq, connection_id, recorded_at, loaded_at,
       CAST((epoch_us(loaded_at) - epoch_us(recorded_at)) // 1000000 AS BIGINT) AS delay_seconds,
       coalesce(later < loaded_at, false) AS superseded
FROM w WHERE loaded_at > recorded_at + INTERVAL 24 HOUR"""

_STATUS = f"coalesce(upper({_strip(_tok('connection_status'))}), 'UNDOCUMENTED')"
STATUS_TRANSITIONS_SQL = f"""
WITH e AS (SELECT DISTINCT log_seq, connection_id, recorded_at, connection_status FROM connection_log),
s AS (SELECT log_seq, connection_id, recorded_at, {_STATUS} AS status FROM e),
w AS (SELECT *, lag(status) OVER (PARTITION BY connection_id ORDER BY recorded_at, log_seq) AS from_status,
             row_number() OVER (PARTITION BY connection_id ORDER BY recorded_at, log_seq) AS rn FROM s)
SELECT log_seq, connection_id, recorded_at, from_status, status AS to_status FROM w
WHERE rn = 1 OR from_status <> status"""

REMEDIATION_RULE_CHECK_SQL = """
WITH g(gap_type) AS (VALUES ('MISSING_CONNECTION'), ('STALE_REVIEW'), ('UNDOCUMENTED_CONNECTION'),
                            ('UNKNOWN_OWNER'), ('MISSING_REVIEW_DATE')),
r(risk_range) AS (VALUES ('HIGH'), ('MEDIUM'), ('LOW')),
expected AS (SELECT gap_type, risk_range FROM g CROSS JOIN r),
counts AS (SELECT gap_type, risk_range, count(*) AS n FROM remediation_rules GROUP BY gap_type, risk_range)
SELECT coalesce(e.gap_type, c.gap_type) AS gap_type, coalesce(e.risk_range, c.risk_range) AS risk_range,
       coalesce(c.n, 0) AS rule_rows,
       CASE WHEN e.gap_type IS NULL THEN 'UNEXPECTED' WHEN coalesce(c.n, 0) = 0 THEN 'MISSING'
            WHEN c.n > 1 THEN 'DUPLICATE' ELSE 'OK' END AS status
FROM expected e FULL JOIN counts c ON e.gap_type = c.gap_type AND e.risk_range = c.risk_range"""

CONNECTION_STATE_AS_OF_SQL = """
SELECT * FROM connection_log WHERE recorded_at <= TIMESTAMPTZ '2026-03-09 23:59:59.999999+00'
QUALIFY row_number() OVER (PARTITION BY connection_id ORDER BY recorded_at DESC, log_seq DESC) = 1"""

_SUMMARY = f"""summary AS (
  SELECT {_KEYS6}, count(*) AS total_connections,
         count(CASE WHEN upper(connection_status) = 'ACTIVE' THEN 1 END) AS active_connections,
         count(CASE WHEN risk_range = 'HIGH' THEN 1 END) AS high_risk,
         count(CASE WHEN is_stale THEN 1 END) AS stale
  FROM map WHERE app_id IS NOT NULL AND app_name IS NOT NULL AND department IS NOT NULL
    AND data_sensitivity IS NOT NULL AND business_critical IS NOT NULL AND owner IS NOT NULL
  GROUP BY {_KEYS6})"""

APP_SUMMARY_SQL = f"{FULL_CTES},\n{_SUMMARY} SELECT * FROM summary"

APP_STATUS_LABELS_SQL = f"""{FULL_CTES},
{_SUMMARY}
SELECT {_KEYS6},
  CASE WHEN upper(data_sensitivity) = 'HIGH' THEN 'HIGH' WHEN upper(data_sensitivity) = 'MEDIUM' THEN 'MEDIUM'
       ELSE 'LOW' END AS sensitivity_band,
  stale > 0 AS has_stale,
  CAST(active_connections AS VARCHAR) || '/' || CAST(total_connections AS VARCHAR) AS connection_label
FROM summary"""

GOVERNANCE_KPIS_SQL = f"""{FULL_CTES}
SELECT (SELECT count(DISTINCT app_id) FROM apps_clean) AS total_apps,
       (SELECT count(*) FROM map) AS total_connections,
       (SELECT count(CASE WHEN risk_range = 'HIGH' THEN 1 END) FROM map) AS high_connections,
       (SELECT count(CASE WHEN risk_range = 'MEDIUM' THEN 1 END) FROM map) AS medium_connections,
       (SELECT count(CASE WHEN risk_range = 'LOW' THEN 1 END) FROM map) AS low_connections,
       (SELECT count(CASE WHEN is_stale THEN 1 END) FROM map) AS stale_connections,
       (SELECT count(*) FROM gaps) AS total_gaps,
       (SELECT count(CASE WHEN priority = 'CRITICAL' THEN 1 END) FROM queue) AS critical_items,
       (SELECT count(CASE WHEN risk_rating = 'COMPLIANT' THEN 1 END) FROM scorecard) AS compliant_departments"""

RISK_DISTRIBUTION_SQL = f"""{FULL_CTES}
SELECT 'HIGH' AS risk_range, count(CASE WHEN risk_range = 'HIGH' THEN 1 END) AS connections FROM map
UNION ALL SELECT 'MEDIUM', count(CASE WHEN risk_range = 'MEDIUM' THEN 1 END) FROM map
UNION ALL SELECT 'LOW', count(CASE WHEN risk_range = 'LOW' THEN 1 END) FROM map"""

DATA_QUALITY_COUNTS_SQL = f"""{FULL_CTES}
SELECT (SELECT count(CASE WHEN owner = 'UNKNOWN' THEN 1 END) FROM apps_clean) AS unknown_owner_apps,
       (SELECT count(CASE WHEN connection_status = 'UNDOCUMENTED' THEN 1 END) FROM conns) AS undocumented_connections,
       (SELECT count(CASE WHEN is_stale THEN 1 END) FROM conns) AS stale_connections"""

DISTINCT_APPLICATIONS_SQL = f"""WITH {CURRENT_CTE}
SELECT 'inventory' AS source, count(DISTINCT app_id) AS distinct_apps FROM app_inventory
UNION ALL SELECT 'map', count(DISTINCT app_id) FROM cur"""

_MATRIX_COLS = ",\n       ".join(
    f"count(DISTINCT CASE WHEN iam_product_id = 'IAM00{i}' THEN app_id END) AS iam00{i}" for i in range(1, 10))
PRODUCT_COVERAGE_MATRIX_SQL = f"""{FULL_CTES}
SELECT department, count(DISTINCT app_id) AS apps,
       {_MATRIX_COLS}
FROM map WHERE department IS NOT NULL GROUP BY department"""

REVIEWER_WORKLOAD_SQL = f"""{FULL_CTES}
SELECT reviewer, count(*) AS connections, count(CASE WHEN is_stale THEN 1 END) AS stale,
       max(last_reviewed) AS last_review
FROM (SELECT *, lower({_strip('reviewed_by')}) AS reviewer FROM conns) WHERE reviewer <> 'unknown'
GROUP BY reviewer"""

STALE_SHARE_BY_PRODUCT_SQL = f"""{FULL_CTES}
SELECT iam_product_id, count(*) AS connections, count(CASE WHEN is_stale THEN 1 END) AS stale,
       CAST(count(CASE WHEN is_stale THEN 1 END) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0 AS stale_pct
FROM conns GROUP BY iam_product_id"""

STALE_SINCE_SQL = f"""{FULL_CTES}
SELECT connection_id, min(app_id) AS app_id, min(last_reviewed) AS last_reviewed,
       min(last_reviewed) + 181 AS stale_since, CAST({AS_OF} - (min(last_reviewed) + 181) AS INTEGER) AS days_stale,
       CASE max(CASE risk_range WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1 ELSE 0 END)
            WHEN 3 THEN 'HIGH' WHEN 2 THEN 'MEDIUM' WHEN 1 THEN 'LOW' END AS risk_range
FROM map WHERE is_stale GROUP BY connection_id"""

REVIEW_DUE_CALENDAR_SQL = f"""{FULL_CTES},
per_conn AS (
  SELECT connection_id, min(last_reviewed + 181) AS due, bool_or(risk_range = 'HIGH') AS high
  FROM map WHERE last_reviewed IS NOT NULL AND last_reviewed + 181 >= {AS_OF} AND last_reviewed + 181 < {AS_OF} + 91
  GROUP BY connection_id)
SELECT CAST(date_trunc('week', due) AS DATE) AS week_start, count(*) AS due_reviews,
       count(CASE WHEN high THEN 1 END) AS high_risk_due
FROM per_conn GROUP BY 1"""

REVIEW_ACTIVITY_BY_MONTH_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM connection_log),
r AS (SELECT iam_product_id, connection_id, {_iso(_tok('last_reviewed'))} AS d,
             lower({_strip(_tok('reviewed_by'))}) AS who FROM e)
SELECT iam_product_id, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS reviews,
       count(DISTINCT connection_id) AS connections, count(DISTINCT who) AS reviewers
FROM r WHERE d IS NOT NULL GROUP BY 1, 2"""

_PER_APP = """per_app AS (
  SELECT app_id, count(*) AS gaps, count(CASE WHEN priority = 'CRITICAL' THEN 1 END) AS critical_items
  FROM queue GROUP BY app_id)"""

HIGH_TIER_EXPOSURE_TOP_SQL = f"""{FULL_CTES},
{_PER_APP},
ranked AS (
  SELECT p.app_id, p.app_name, coalesce(a.gaps, 0) AS gaps, coalesce(a.critical_items, 0) AS critical_items
  FROM profile p LEFT JOIN per_app a ON a.app_id = p.app_id WHERE p.high_tier)
SELECT CAST(row_number() OVER (ORDER BY gaps DESC, critical_items DESC, app_id) AS INTEGER) AS rank,
       app_id, app_name, gaps, critical_items
FROM ranked ORDER BY gaps DESC, critical_items DESC, app_id LIMIT 50"""

OWNER_PORTFOLIO_SQL = f"""{FULL_CTES},
{_PER_APP},
owned AS (SELECT DISTINCT lower({_strip('owner')}) AS owner, app_id FROM apps_clean)
SELECT o.owner, count(o.app_id) AS apps, count(CASE WHEN p.high_tier THEN 1 END) AS high_tier_apps,
       CAST(coalesce(sum(a.gaps), 0) AS BIGINT) AS gaps,
       CAST(coalesce(sum(a.critical_items), 0) AS BIGINT) AS critical_items
FROM owned o LEFT JOIN profile p ON p.app_id = o.app_id LEFT JOIN per_app a ON a.app_id = o.app_id
GROUP BY o.owner"""

_APP_PEOPLE = "people AS (SELECT app_id, min(owner) AS owner, min(department) AS department FROM apps_clean GROUP BY app_id)"

GAPS_BY_DEPARTMENT_SQL = f"""{FULL_CTES},
{_APP_PEOPLE}
SELECT coalesce(p.department, 'UNKNOWN') AS department, g.gap_type, g.risk_range, g.app_id, g.app_name, g.detail,
       g.recommended_action
FROM gaps g LEFT JOIN people p ON p.app_id = g.app_id"""

QUEUE_BY_OWNER_SQL = f"""{FULL_CTES},
{_APP_PEOPLE}
SELECT q.responsible_owner, coalesce(p.owner, 'UNKNOWN') AS app_owner, coalesce(p.department, 'UNKNOWN') AS department,
       q.priority, q.gap_type, q.app_id, q.detail, q.deadline
FROM queue q LEFT JOIN people p ON p.app_id = q.app_id"""

DEPARTMENT_FULL_COVERAGE_SQL = f"""{FULL_CTES},
members AS (SELECT DISTINCT department, app_id FROM apps_clean),
per_app AS (SELECT app_id, count(*) AS gaps,
                   count(CASE WHEN gap_type = 'MISSING_CONNECTION' THEN 1 END) AS missing FROM gaps GROUP BY app_id)
SELECT m.department, count(m.app_id) AS apps,
       count(CASE WHEN coalesce(a.missing, 0) = 0 THEN 1 END) AS fully_covered_apps,
       CAST(coalesce(sum(a.gaps), 0) AS BIGINT) AS gaps
FROM members m LEFT JOIN per_app a ON a.app_id = m.app_id GROUP BY m.department"""

UNSUPPORTED_ENVIRONMENT_CONNECTIONS_SQL = f"""{FULL_CTES}
SELECT DISTINCT m.connection_id, m.app_id, m.environment, m.iam_product_id
FROM map m JOIN iam_products p ON p.product_id = m.iam_product_id
WHERE m.environment IS NOT NULL AND NOT list_contains(p.supported_environments, {_strip('m.environment')})"""

STALE_BY_PRODUCT_CYCLE_SQL = f"""{FULL_CTES}
SELECT c.connection_id, c.iam_product_id, c.days_since_review, coalesce(p.review_cycle_days, 180) AS cycle_days,
       coalesce(c.days_since_review > coalesce(p.review_cycle_days, 180), false) AS is_stale
FROM conns c LEFT JOIN iam_products p ON p.product_id = c.iam_product_id"""

PRODUCT_REQUIREMENTS_SQL = """
SELECT DISTINCT product_id, sensitivity, product_name, type, review_cycle_days
FROM (SELECT product_id, unnest(required_for_sensitivity) AS sensitivity, product_name, type, review_cycle_days
      FROM iam_products)"""

REGISTRY_REQUIRED_PRODUCTS_SQL = f"""{FULL_CTES},
req AS (SELECT DISTINCT product_id, sensitivity FROM (
          SELECT product_id, unnest(required_for_sensitivity) AS sensitivity FROM iam_products)),
need AS (SELECT DISTINCT a.app_id, r.product_id FROM apps_clean a JOIN req r ON r.sensitivity = a.data_sensitivity)
SELECT n.app_id, n.product_id,
       EXISTS (SELECT 1 FROM cur c WHERE c.app_id = n.app_id AND c.iam_product_id = n.product_id) AS connected
FROM need n"""

_APP_FIELDS = ("app_name", "owner", "department", "sub_department", "environment", "data_sensitivity",
               "business_critical", "region")
_CONN_FIELDS = ("connection_status", "last_reviewed", "reviewed_by")


def _LIST(xs: tuple[str, ...]) -> str:
    return ", ".join(f"'{x}'" for x in xs)


LATEST_VALUES_CTE = f"""latest AS (
  SELECT entity_type, entity_id, field_name, new_value, proposed_at, update_id, source_system
  FROM (SELECT DISTINCT * EXCLUDE (field_name), lower({_strip('field_name')}) AS field_name FROM field_updates)
  WHERE new_value IS NOT NULL AND (
    (entity_type = 'application' AND field_name IN ({_LIST(_APP_FIELDS)}))
    OR (entity_type = 'connection' AND field_name IN ({_LIST(_CONN_FIELDS)})))
  QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id, field_name
                             ORDER BY proposed_at DESC, update_id DESC) = 1)"""

MERGE_FIELD_UPDATES_SQL = f"WITH {LATEST_VALUES_CTE} SELECT * FROM latest"

_CASE_FIELD = "CASE l.field_name " + " ".join(f"WHEN '{f}' THEN a.{f}" for f in _APP_FIELDS) + " END"
CONFLICTS_CTE = f"""{LATEST_VALUES_CTE},
{APPS_CLEAN_CTE},
props AS (
  SELECT l.entity_id AS app_id, l.field_name, l.new_value AS proposed_value, l.proposed_at,
         r.conflict_resolution AS resolution
  FROM latest l JOIN field_rules r ON r.field_name = l.field_name WHERE l.entity_type = 'application'),
curv AS (
  SELECT l.app_id, l.field_name, min({_CASE_FIELD.replace('l.field_name', 'l.field_name')}) AS current_value
  FROM props l JOIN apps_clean a ON a.app_id = l.app_id GROUP BY l.app_id, l.field_name),
conflicts AS (
  SELECT p.app_id, p.field_name, c.current_value, p.proposed_value, p.resolution,
         CASE WHEN p.resolution = 'use_most_recent' THEN p.proposed_value ELSE c.current_value END AS resolved_value,
         CAST(timezone('UTC', p.proposed_at) AS DATE) + s.sla_days AS review_due
  FROM props p JOIN curv c ON c.app_id = p.app_id AND c.field_name = p.field_name
  LEFT JOIN conflict_procedures s ON s.procedure = p.resolution
  WHERE p.proposed_value IS DISTINCT FROM c.current_value)"""

RESOLVE_CONFLICTS_SQL = f"WITH {CONFLICTS_CTE} SELECT * FROM conflicts"

_APPLIED = ", ".join(
    f"coalesce((SELECT max(resolved_value) FROM conflicts k WHERE k.app_id = a.app_id AND k.field_name = '{f}' "
    f"AND k.resolution = 'use_most_recent'), a.{f}) AS {f}" if f in _APP_FIELDS else f"a.{f}"
    for f in ("app_id", "app_name", "owner", "department", "sub_department", "environment", "data_sensitivity",
              "business_critical", "region", "last_updated"))
APPLY_RESOLVED_UPDATES_SQL = f"WITH {CONFLICTS_CTE} SELECT {_APPLIED} FROM apps_clean a"

FIELD_SURVIVORSHIP_SQL = f"""{FULL_CTES},
inv AS (SELECT app_id, min(CASE WHEN owner <> 'UNKNOWN' THEN owner END) AS owner FROM apps_clean GROUP BY app_id),
rev AS (SELECT app_id, reviewed_by FROM conns WHERE last_reviewed IS NOT NULL AND reviewed_by <> 'UNKNOWN'
        QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY last_reviewed DESC, connection_id DESC) = 1),
fb AS (SELECT max(fallback_source) AS src FROM field_rules WHERE field_name = 'owner')
SELECT i.app_id,
  CASE WHEN i.owner IS NOT NULL THEN i.owner
       WHEN (SELECT src FROM fb) = 'connection_log' AND r.reviewed_by IS NOT NULL THEN r.reviewed_by
       ELSE 'UNKNOWN' END AS owner,
  CASE WHEN i.owner IS NOT NULL THEN 'application_inventory'
       WHEN (SELECT src FROM fb) = 'connection_log' AND r.reviewed_by IS NOT NULL THEN 'connection_log'
       ELSE 'none' END AS owner_source
FROM inv i LEFT JOIN rev r ON r.app_id = i.app_id"""

FIELDS_DUE_FOR_REFRESH_SQL = f"""WITH {APPS_CLEAN_CTE},
apps AS (SELECT app_id, max(last_updated) AS last_updated FROM apps_clean GROUP BY app_id),
f AS (SELECT field_name, schedule_days FROM field_rules
      WHERE update_mode = 'SCHEDULED' AND authoritative_source = 'application_inventory')
SELECT a.app_id, f.field_name, a.last_updated, f.schedule_days,
       CAST({AS_OF} - a.last_updated AS INTEGER) - f.schedule_days AS days_overdue
FROM apps a CROSS JOIN f
WHERE a.last_updated IS NULL OR CAST({AS_OF} - a.last_updated AS INTEGER) > f.schedule_days"""

_SENS = f"upper({_strip(_tok('data_sensitivity'))})"
_UPD = _tok("last_updated")
_REV = _tok("last_reviewed")
VALIDATE_SOURCES_SQL = f"""
WITH inv AS (SELECT *, count(*) AS n FROM app_inventory GROUP BY ALL),
inv_app AS (
  SELECT app_id, sum(n - 1) AS dup, count(*) AS versions,
         count(CASE WHEN {_UPD} IS NOT NULL AND {_iso(_UPD)} IS NULL THEN 1 END) AS bad_date,
         count(CASE WHEN {_SENS} IS NOT NULL AND {_SENS} NOT IN ('HIGH', 'MEDIUM', 'LOW') THEN 1 END) AS bad_sens
  FROM inv GROUP BY app_id),
log AS (SELECT log_seq, min(connection_id) AS connection_id, min(app_id) AS app_id,
               min(iam_product_id) AS iam_product_id, min(last_reviewed) AS last_reviewed, count(*) AS n
        FROM connection_log GROUP BY log_seq),
issues AS (
  SELECT 'app_inventory' AS source, app_id AS record_id, CAST(NULL AS BIGINT) AS log_seq, 'DUPLICATE_ROW' AS issue,
         CAST(dup AS BIGINT) AS rows FROM inv_app WHERE dup > 0
  UNION ALL SELECT 'app_inventory', app_id, NULL, 'CONFLICTING_KEY', versions FROM inv_app WHERE versions > 1
  UNION ALL SELECT 'app_inventory', app_id, NULL, 'BAD_DATE', bad_date FROM inv_app WHERE bad_date > 0
  UNION ALL SELECT 'app_inventory', app_id, NULL, 'BAD_SENSITIVITY', bad_sens FROM inv_app WHERE bad_sens > 0
  UNION ALL SELECT 'connection_log', connection_id, log_seq, 'DUPLICATE_ROW', n - 1 FROM log WHERE n > 1
  UNION ALL SELECT 'connection_log', connection_id, log_seq, 'BAD_DATE', 1 FROM log
            WHERE {_REV} IS NOT NULL AND {_iso(_REV)} IS NULL
  UNION ALL SELECT 'connection_log', connection_id, log_seq, 'FUTURE_DATE', 1 FROM log WHERE {_iso(_REV)} > {AS_OF}
  UNION ALL SELECT 'connection_log', connection_id, log_seq, 'UNKNOWN_APP', 1 FROM log l
            WHERE NOT EXISTS (SELECT 1 FROM app_inventory a WHERE a.app_id = l.app_id)
  UNION ALL SELECT 'connection_log', connection_id, log_seq, 'UNKNOWN_PRODUCT', 1 FROM log l
            WHERE NOT EXISTS (SELECT 1 FROM iam_products p WHERE p.product_id = l.iam_product_id))
SELECT * FROM issues"""


def _month_ends(first: tuple[int, int], count: int) -> list[str]:
    import datetime

    out = []
    y, m = first
    for _ in range(count):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append((datetime.date(ny, nm, 1) - datetime.timedelta(days=1)).isoformat())
        y, m = ny, nm
    return out


def _scorecard_at(day: str) -> str:
    return (f"(\n{all_ctes(f'DATE {chr(39)}{day}{chr(39)}', f'{day} 23:59:59.999999+00')}\n"
            f"SELECT DATE '{day}' AS as_of, department, total_connections, active_connections, stale_connections,"
            f" coverage_pct, risk_rating FROM scorecard)")


SCORECARD_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM {_scorecard_at(d)}" for d in _month_ends((2025, 4), 12))


def _finding_keys_at(day: str) -> str:
    return (f"(\n{all_ctes(f'DATE {chr(39)}{day}{chr(39)}', f'{day} 23:59:59.999999+00')}\n"
            "SELECT DISTINCT gap_type, app_id, CASE WHEN gap_type = 'STALE_REVIEW' THEN NULL ELSE detail END AS detail"
            " FROM gaps)")


GAP_DELTA_BETWEEN_RUNS_SQL = f"""
WITH old AS (SELECT * FROM {_finding_keys_at('2025-12-09')}),
new AS (SELECT * FROM {_finding_keys_at('2026-03-09')})
SELECT gap_type, app_id, detail, 'NEW' AS change FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL
SELECT gap_type, app_id, detail, 'CLOSED' AS change FROM (SELECT * FROM old EXCEPT SELECT * FROM new)"""

MASTER_MAP_EXPORT_SQL = f"""{FULL_CTES}
SELECT connection_id, app_id, app_name, owner, department, environment, data_sensitivity, business_critical,
       iam_product_id, product_name, type, connection_status, last_reviewed, reviewed_by, days_since_review,
       is_stale, risk_range FROM map"""

GOVERNANCE_RUN_RECORD_SQL = f"""{FULL_CTES}
SELECT {AS_OF} AS as_of, (SELECT count(DISTINCT app_id) FROM apps_clean) AS apps,
       (SELECT count(*) FROM map) AS connections, (SELECT count(*) FROM gaps) AS gaps,
       (SELECT count(CASE WHEN priority = 'CRITICAL' THEN 1 END) FROM queue) AS critical"""
