"""DuckDB SQL stating the expected results of the core audit queries.

Each constant is a complete query over views named after the source tables
(app_inventory, connection_log, iam_products, remediation_rules).  They are
written independently of the DataFrame code and serve as its test oracle;
the run date is 2026-03-09 and the stale threshold 180 days.
"""

from __future__ import annotations

from warden.functions.text import NULL_TOKENS

_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)
_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _tok(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _iso(x: str) -> str:
    s = _strip(x)
    return (f"(CASE WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]|$)') "
            f"THEN try_cast(substr({s}, 1, 10) AS DATE) END)")


AS_OF_TEXT = "2026-03-09"
AS_OF = f"DATE '{AS_OF_TEXT}'"

APPS_CLEAN_CTE = f"""apps_clean AS (
  SELECT {_tok('app_id')} AS app_id, {_tok('app_name')} AS app_name,
         coalesce({_tok('owner')}, 'UNKNOWN') AS owner,
         coalesce({_tok('department')}, 'UNKNOWN') AS department,
         {_tok('sub_department')} AS sub_department, {_tok('environment')} AS environment,
         upper({_strip(_tok('data_sensitivity'))}) AS data_sensitivity,
         coalesce({_tok('business_critical')}, 'No') AS business_critical,
         {_tok('region')} AS region, {_iso(_tok('last_updated'))} AS last_updated
  FROM app_inventory)"""

def current_cte(cutoff: str | None = None) -> str:
    """Latest entry per connection, optionally among entries recorded up to a UTC instant."""
    where = f"WHERE recorded_at <= TIMESTAMPTZ '{cutoff}'" if cutoff else ""
    return f"""cur AS (
  SELECT * FROM connection_log {where}
  QUALIFY row_number() OVER (PARTITION BY connection_id ORDER BY recorded_at DESC, log_seq DESC) = 1)"""


CURRENT_CTE = current_cte()


def conns_clean_cte(as_of: str = AS_OF) -> str:
    return f"""conns AS (
  SELECT connection_id, app_id, iam_product_id,
         coalesce({_strip(_tok('connection_status'))}, 'UNDOCUMENTED') AS connection_status,
         lr AS last_reviewed, coalesce({_tok('reviewed_by')}, 'UNKNOWN') AS reviewed_by, notes,
         CAST({as_of} - lr AS INTEGER) AS days_since_review,
         coalesce(CAST({as_of} - lr AS INTEGER) > 180, false) AS is_stale
  FROM (SELECT *, {_iso(_tok('last_reviewed'))} AS lr FROM cur))"""


CONNS_CLEAN_CTE = conns_clean_cte()

MAP_CTE = f"""map0 AS (
  SELECT c.*, a.app_name, a.owner, a.department, a.environment, a.data_sensitivity,
         a.business_critical, p.product_name, p.type, p.review_cycle_days
  FROM conns c LEFT JOIN apps_clean a ON c.app_id = a.app_id
  LEFT JOIN iam_products p ON c.iam_product_id = p.product_id),
map AS (
  SELECT *, CASE
    WHEN data_sensitivity = 'HIGH' AND {_strip('business_critical')} = 'Yes'
         AND {_strip('environment')} = 'Production' THEN 'HIGH'
    WHEN data_sensitivity = 'MEDIUM' OR is_stale
         OR upper({_strip('connection_status')}) IN ('PENDING', 'UNDOCUMENTED', '') THEN 'MEDIUM'
    ELSE 'LOW' END AS risk_range
  FROM map0)"""

def base_ctes(as_of: str = AS_OF, cutoff: str | None = None) -> str:
    return f"WITH {APPS_CLEAN_CTE},\n{current_cte(cutoff)},\n{conns_clean_cte(as_of)},\n{MAP_CTE}"


BASE_CTES = base_ctes()


def gap_ctes(as_of: str = AS_OF) -> str:
    return f"""profile AS (
  SELECT app_id, min(app_name) AS app_name,
         bool_or(data_sensitivity = 'HIGH' AND business_critical = 'Yes' AND environment = 'Production') AS high_tier,
         bool_or(data_sensitivity = 'MEDIUM') AS medium_tier
  FROM apps_clean GROUP BY app_id),
required AS (
  SELECT app_id, app_name, 'HIGH' AS tier, unnest(['IAM001', 'IAM002', 'IAM003', 'IAM004', 'IAM005']) AS product_id
  FROM profile WHERE high_tier
  UNION ALL
  SELECT app_id, app_name, 'MEDIUM' AS tier, unnest(['IAM001', 'IAM003', 'IAM004']) AS product_id
  FROM profile WHERE medium_tier),
missing AS (
  SELECT r.* FROM required r
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.app_id = r.app_id AND c.iam_product_id = r.product_id)),
g_missing AS (
  SELECT 'MISSING_CONNECTION' AS gap_type, tier AS risk_range, app_id, app_name,
         'Required IAM product ' || product_id || ' not connected' AS detail,
         'Connect ' || app_id || ' to ' || product_id
           || CASE WHEN tier = 'HIGH' THEN ' immediately' ELSE ' within 30 days' END AS recommended_action,
         CASE WHEN tier = 'HIGH' THEN 1 ELSE 2 END AS blk, app_id AS k1, product_id AS k2
  FROM missing),
g_stale AS (
  SELECT 'STALE_REVIEW' AS gap_type, risk_range, app_id, app_name,
         'Last reviewed ' || CAST(days_since_review AS VARCHAR) || ' days ago (threshold: 180 days)' AS detail,
         'Schedule immediate access review with application owner' AS recommended_action,
         3 AS blk, connection_id AS k1, CAST(NULL AS VARCHAR) AS k2
  FROM map WHERE is_stale),
g_undoc AS (
  SELECT 'UNDOCUMENTED_CONNECTION' AS gap_type, risk_range, app_id, app_name,
         'Connection ' || connection_id || ' has no documented status' AS detail,
         'Review and document connection status within 14 days' AS recommended_action,
         4 AS blk, connection_id AS k1, CAST(NULL AS VARCHAR) AS k2
  FROM map WHERE upper(connection_status) = 'UNDOCUMENTED'),
g_owner AS (
  SELECT 'UNKNOWN_OWNER' AS gap_type, 'MEDIUM' AS risk_range, u.app_id, p.app_name,
         'No registered application owner' AS detail,
         'Assign owner in application inventory within 7 days' AS recommended_action,
         5 AS blk, u.app_id AS k1, CAST(NULL AS VARCHAR) AS k2
  FROM (SELECT DISTINCT app_id FROM map WHERE owner = 'UNKNOWN') u LEFT JOIN profile p ON p.app_id = u.app_id),
g_review AS (
  SELECT 'MISSING_REVIEW_DATE' AS gap_type, risk_range, app_id, app_name,
         'Active connection ' || connection_id || ' has no review date recorded' AS detail,
         'Confirm review date with application owner' AS recommended_action,
         6 AS blk, connection_id AS k1, CAST(NULL AS VARCHAR) AS k2
  FROM map WHERE upper(connection_status) = 'ACTIVE' AND last_reviewed IS NULL),
gaps AS (
  SELECT * FROM (SELECT * FROM g_missing UNION ALL SELECT * FROM g_stale UNION ALL SELECT * FROM g_undoc
                 UNION ALL SELECT * FROM g_owner UNION ALL SELECT * FROM g_review)
  QUALIFY row_number() OVER (PARTITION BY gap_type, app_id, detail
    ORDER BY blk, k1 NULLS FIRST, k2 NULLS FIRST, risk_range NULLS FIRST, app_name NULLS FIRST) = 1),
rules AS (SELECT DISTINCT * FROM remediation_rules),
queue AS (
  SELECT coalesce(r.priority, 'MEDIUM') AS priority, g.gap_type, upper(g.risk_range) AS risk_range, g.app_id,
         g.app_name, g.detail, coalesce(r.action, 'Review and remediate within 30 days.') AS recommended_action,
         coalesce(r.owner, 'application_owner') AS responsible_owner,
         {as_of} + coalesce(r.deadline_days, 30) AS deadline,
         coalesce(r.deadline_days, 30) AS deadline_days,
         CASE coalesce(r.priority, 'MEDIUM') WHEN 'CRITICAL' THEN 0 WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2
              WHEN 'LOW' THEN 3 ELSE 4 END AS prank, g.blk, g.k1, g.k2
  FROM gaps g LEFT JOIN rules r ON r.gap_type = g.gap_type AND r.risk_range = upper(g.risk_range))"""


GAP_CTES = gap_ctes()

_CONN_STATS = """SELECT department, count(connection_id) AS total_connections,
       count(CASE WHEN upper(connection_status) = 'ACTIVE' THEN 1 END) AS active_connections,
       count(CASE WHEN risk_range = 'HIGH' THEN 1 END) AS high_risk_connections,
       count(CASE WHEN risk_range = 'MEDIUM' THEN 1 END) AS medium_risk_connections,
       count(CASE WHEN risk_range = 'LOW' THEN 1 END) AS low_risk_connections,
       count(CASE WHEN is_stale THEN 1 END) AS stale_connections,
       count(CASE WHEN upper(connection_status) = 'UNDOCUMENTED' THEN 1 END) AS undocumented
FROM map WHERE department IS NOT NULL GROUP BY department"""

DEPARTMENT_CONNECTION_STATS_SQL = f"{BASE_CTES} {_CONN_STATS}"

SCORECARD_ONLY_CTES = f"""app_stats AS (
  SELECT department, count(app_id) AS total_apps,
         count(CASE WHEN data_sensitivity = 'HIGH' THEN 1 END) AS high_sensitivity_apps,
         count(CASE WHEN business_critical = 'Yes' THEN 1 END) AS critical_apps
  FROM apps_clean GROUP BY department),
conn_stats AS ({_CONN_STATS}),
sc0 AS (
  SELECT a.department, a.total_apps, a.high_sensitivity_apps, a.critical_apps,
         coalesce(c.total_connections, 0) AS total_connections,
         coalesce(c.active_connections, 0) AS active_connections,
         coalesce(c.high_risk_connections, 0) AS high_risk_connections,
         coalesce(c.medium_risk_connections, 0) AS medium_risk_connections,
         coalesce(c.low_risk_connections, 0) AS low_risk_connections,
         coalesce(c.stale_connections, 0) AS stale_connections,
         coalesce(c.undocumented, 0) AS undocumented
  FROM app_stats a LEFT JOIN conn_stats c ON a.department = c.department),
sc1 AS (
  SELECT *, CASE WHEN total_connections = 0 THEN 0.0
    ELSE round_even(CAST(active_connections AS DOUBLE) / CAST(total_connections AS DOUBLE) * 100.0 * 10.0, 0) / 10.0
    END AS coverage_pct FROM sc0),
scorecard AS (
  SELECT *, CASE
    WHEN high_sensitivity_apps > 0 AND coverage_pct < 80 THEN 'CRITICAL'
    WHEN coverage_pct < 90 OR stale_connections > 3 THEN 'AT RISK'
    WHEN coverage_pct >= 95 AND stale_connections = 0 THEN 'COMPLIANT'
    ELSE 'MONITOR' END AS risk_rating FROM sc1)"""


def all_ctes(as_of: str = AS_OF, cutoff: str | None = None) -> str:
    """Every intermediate result of the audit, as of a run date and a state cutoff."""
    return f"{base_ctes(as_of, cutoff)},\n{gap_ctes(as_of)},\n{SCORECARD_ONLY_CTES}"


FULL_CTES = all_ctes()
SCORECARD_CTES = FULL_CTES


GAP_COLS = "gap_type, risk_range, app_id, app_name, detail, recommended_action"
QUEUE_COLS = ("priority, gap_type, risk_range, app_id, app_name, detail, recommended_action, "
              "responsible_owner, deadline, deadline_days")

CLEAN_APPLICATIONS_SQL = f"WITH {APPS_CLEAN_CTE} SELECT * FROM apps_clean"
CURRENT_CONNECTIONS_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur"
DEDUPE_CONNECTION_LOG_SQL = "SELECT DISTINCT * FROM connection_log"
CLEAN_CONNECTIONS_SQL = f"WITH {CURRENT_CTE},\n{CONNS_CLEAN_CTE} SELECT * FROM conns"
CONNECTION_MAP_SQL = f"""{BASE_CTES}
SELECT connection_id, app_id, iam_product_id, connection_status, last_reviewed, reviewed_by, notes,
       days_since_review, is_stale, app_name, owner, department, environment, data_sensitivity,
       business_critical, product_name, type, review_cycle_days, risk_range FROM map"""
CLASSIFY_RISK_SQL = f"{BASE_CTES} SELECT connection_id, app_id, risk_range FROM map"
REQUIRED_PRODUCTS_SQL = f"{FULL_CTES} SELECT app_id, tier, product_id FROM required"
MISSING_CONNECTIONS_SQL = f"{FULL_CTES} SELECT app_id, tier, product_id FROM missing"
GAP_MISSING_HIGH_SQL = f"{FULL_CTES} SELECT {GAP_COLS} FROM g_missing WHERE risk_range = 'HIGH'"
GAP_MISSING_MEDIUM_SQL = f"{FULL_CTES} SELECT {GAP_COLS} FROM g_missing WHERE risk_range = 'MEDIUM'"
GAP_STALE_REVIEW_SQL = f"{FULL_CTES} SELECT {GAP_COLS} FROM g_stale"
GAP_UNDOCUMENTED_SQL = f"{FULL_CTES} SELECT {GAP_COLS} FROM g_undoc"
GAP_UNKNOWN_OWNER_SQL = f"{FULL_CTES} SELECT {GAP_COLS} FROM g_owner"
GAP_MISSING_REVIEW_DATE_SQL = f"{FULL_CTES} SELECT {GAP_COLS} FROM g_review"
GOVERNANCE_GAPS_SQL = f"{FULL_CTES} SELECT {GAP_COLS} FROM gaps"
REMEDIATION_QUEUE_SQL = f"{FULL_CTES} SELECT {QUEUE_COLS} FROM queue ORDER BY prank, deadline_days, blk, k1, k2"
TOP_REMEDIATIONS_SQL = f"""{FULL_CTES}
SELECT CAST(row_number() OVER (ORDER BY prank, deadline_days, blk, k1, k2) AS INTEGER) AS position, {QUEUE_COLS}
FROM queue ORDER BY prank, deadline_days, blk, k1, k2 LIMIT 20"""
CRITICAL_TICKET_KEYS_SQL = f"""{FULL_CTES}
SELECT responsible_owner AS assignee_role, app_id, gap_type, detail, recommended_action AS action, deadline AS due
FROM queue WHERE priority = 'CRITICAL'"""

DEPARTMENT_APP_STATS_SQL = f"""WITH {APPS_CLEAN_CTE}
SELECT department, count(app_id) AS total_apps,
       count(CASE WHEN data_sensitivity = 'HIGH' THEN 1 END) AS high_sensitivity_apps,
       count(CASE WHEN business_critical = 'Yes' THEN 1 END) AS critical_apps
FROM apps_clean GROUP BY department"""


DEPARTMENT_SCORECARD_SQL = f"""{SCORECARD_CTES}
SELECT * FROM scorecard ORDER BY risk_rating, high_sensitivity_apps DESC, department"""

COVERAGE_BANDS_SQL = f"""{SCORECARD_CTES}
SELECT department, coverage_pct,
       CASE WHEN coverage_pct >= 95 THEN 'GREEN' WHEN coverage_pct >= 80 THEN 'ORANGE' ELSE 'RED' END AS band,
       least(coverage_pct, 100.0) AS bar_pct
FROM scorecard"""
