"""Governance findings ("gaps") and their deduplication.

Every finding row carries a hidden order key: the detector block (1 to 6)
and a source key, so that deduplication and the remediation queue are
deterministic however the data is partitioned.  Blocks:

1. MISSING_CONNECTION for HIGH-tier applications, key (app_id, product)
2. MISSING_CONNECTION for MEDIUM-tier applications, key (app_id, product)
3. STALE_REVIEW, key connection_id
4. UNDOCUMENTED_CONNECTION, key connection_id
5. UNKNOWN_OWNER, key app_id
6. MISSING_REVIEW_DATE, key connection_id
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warden.policy import Policy

GAP_COLUMNS = ("gap_type", "risk_range", "app_id", "app_name", "detail", "recommended_action")
ORDER_COLUMNS = ("_block", "_k1", "_k2")

# Details that identify findings, with the product or connection id to fill in.
MISSING_PRODUCT = "Required IAM product %s not connected"
NO_STATUS = "Connection %s has no documented status"
NO_REVIEW_DATE = "Active connection %s has no review date recorded"
NO_OWNER = "No registered application owner"


def required_pairs(profile: DataFrame, policy: Policy, keep: tuple[str, ...] = ()) -> DataFrame:
    """(app_id, app_name, tier, product_id) for every product an application's tier requires.

    The tier lists are fixed by the policy.  Built from the one-row-per-app
    profile, so each triple appears once without another shuffle.  `keep`
    names extra columns of the profile to carry along.
    """
    high = F.array(*[F.lit(p) for p in policy.high_tier_products])
    medium = F.array(*[F.lit(p) for p in policy.medium_tier_products])
    tiers = F.array(
        F.when(F.col("high_tier"), F.struct(F.lit("HIGH").alias("tier"), high.alias("products"))),
        F.when(F.col("medium_tier"), F.struct(F.lit("MEDIUM").alias("tier"), medium.alias("products"))),
    )
    per_tier = profile.select(*keep, "app_id", "app_name", F.explode(F.filter(tiers, lambda t: t.isNotNull())).alias("t"))
    return per_tier.select(*keep, "app_id", "app_name", F.col("t.tier").alias("tier"),
                           F.explode(F.array_distinct("t.products")).alias("product_id"))


def connected_pairs(current: DataFrame) -> DataFrame:
    """Distinct (app_id, product_id) pairs with at least one current connection, any status.

    Collapsing to distinct pairs first (with map-side combining) removes the
    skew of shared applications before the anti join.
    """
    return current.select("app_id", F.col("iam_product_id").alias("product_id")).distinct()


def _has_product(policy: Policy) -> dict[str, str]:
    """For each product that a tier requires, the column that tells whether an application has it."""
    return {p: f"_has_{i}" for i, p in enumerate(sorted({*policy.high_tier_products, *policy.medium_tier_products}))}


def _links_by_app(current: DataFrame, policy: Policy) -> DataFrame:
    """One row per linked application that tells which of the tiers' products it has."""
    has = [F.max(F.col("iam_product_id") == p).alias(name) for p, name in _has_product(policy).items()]
    return current.groupBy("app_id").agg(*has).withColumn("_is_linked", F.lit(True))


def missing_pairs(profile: DataFrame, current: DataFrame, policy: Policy) -> DataFrame:
    """Required pairs without any current connection; ids compared exactly.

    The links collapse to one row per application that tells which of the tiers'
    products it has. Map-side combining removes the skew of shared applications,
    and the join needs neither a row per pair nor a shuffle of the profile.
    """
    has = F.array_compact(F.array(*[F.when(F.col(name), F.lit(p)) for p, name in _has_product(policy).items()]))
    pairs = required_pairs(profile.join(_links_by_app(current, policy), "app_id", "left").withColumn("_linked", has), policy, keep=("_linked",))
    return pairs.filter(~F.array_contains("_linked", F.col("product_id"))).drop("_linked")


def _finding(block: int | Column, gap_type: str, risk: Column, about: Column | None = None, link: Column | None = None) -> Column:
    """What tells a finding apart, without its texts.

    `about` is the product, link or review age that its detail names; `link` orders findings that share one detail.
    """
    no_text = F.lit(None).cast("string")
    return F.struct(
        F.lit(gap_type).alias("gap_type"), risk.alias("risk_range"), (no_text if about is None else about.cast("string")).alias("_about"),
        (F.lit(block) if isinstance(block, int) else block).alias("_block"), (no_text if link is None else link).alias("_link"))


def _project(df: DataFrame) -> DataFrame:
    return df.select("app_id", "app_name", "g.*")


def described(findings: DataFrame, policy: Policy | None = None) -> DataFrame:
    """Findings with their detail, recommended action and order key; only stale reviews depend on the policy."""
    about, block = F.col("_about"), F.col("_block")
    stale_after = (policy or Policy()).stale_after_days
    detail = (
        F.when(block <= 2, F.format_string(MISSING_PRODUCT, about))
        .when(block == 3, F.format_string(f"Last reviewed %s days ago (threshold: {stale_after} days)", about))
        .when(block == 4, F.format_string(NO_STATUS, about))
        .when(block == 5, F.lit(NO_OWNER)).otherwise(F.format_string(NO_REVIEW_DATE, about)))
    action = (
        F.when(block == 1, F.format_string("Connect %s to %s immediately", F.col("app_id"), about))
        .when(block == 2, F.format_string("Connect %s to %s within 30 days", F.col("app_id"), about))
        .when(block == 3, F.lit("Schedule immediate access review with application owner"))
        .when(block == 4, F.lit("Review and document connection status within 14 days"))
        .when(block == 5, F.lit("Assign owner in application inventory within 7 days"))
        .otherwise(F.lit("Confirm review date with application owner")))
    source = F.when(block == 3, F.col("_link")).when(block.isin(4, 6), about).otherwise(F.col("app_id"))
    return findings.select("gap_type", "risk_range", "app_id", "app_name", detail.alias("detail"), action.alias("recommended_action"),
                           "_block", source.alias("_k1"), F.when(block <= 2, about).alias("_k2"))


def _missing(missing: DataFrame) -> DataFrame:
    block = F.when(F.col("tier") == "HIGH", F.lit(1)).otherwise(F.lit(2))
    return _project(missing.select("app_id", "app_name", _finding(block, "MISSING_CONNECTION", F.col("tier"), F.col("product_id")).alias("g")))


def missing_gap_rows(missing: DataFrame) -> DataFrame:
    """Blocks 1 and 2: one finding per required product an application lacks."""
    return described(_missing(missing))


def _stale() -> tuple[Column, Column]:
    return F.col("is_stale"), _finding(3, "STALE_REVIEW", F.col("risk_range"), F.col("days_since_review"), F.col("connection_id"))


def _undocumented() -> tuple[Column, Column]:
    cond = F.upper(F.col("connection_status")) == "UNDOCUMENTED"
    return cond, _finding(4, "UNDOCUMENTED_CONNECTION", F.col("risk_range"), F.col("connection_id"))


def _missing_review_date() -> tuple[Column, Column]:
    cond = (F.upper(F.col("connection_status")) == "ACTIVE") & F.col("last_reviewed").isNull()
    return cond, _finding(6, "MISSING_REVIEW_DATE", F.col("risk_range"), F.col("connection_id"))


def _row_detector(conn_map: DataFrame, detector: tuple[Column, Column]) -> DataFrame:
    cond, finding = detector
    return _project(conn_map.filter(F.coalesce(cond, F.lit(False))).select("app_id", "app_name", finding.alias("g")))


def stale_gap_rows(conn_map: DataFrame, policy: Policy) -> DataFrame:
    """Block 3: one finding per stale map row, whatever its status."""
    return described(_row_detector(conn_map, _stale()), policy)


def undocumented_gap_rows(conn_map: DataFrame) -> DataFrame:
    """Block 4: one finding per map row whose status is UNDOCUMENTED in any case."""
    return described(_row_detector(conn_map, _undocumented()))


def missing_review_date_gap_rows(conn_map: DataFrame) -> DataFrame:
    """Block 6: one finding per ACTIVE map row without a usable review date."""
    return described(_row_detector(conn_map, _missing_review_date()))


def _from_rows(conn_map: DataFrame) -> DataFrame:
    """Blocks 3, 4 and 6 in one pass over the map.

    Each map row yields an array of the findings it raises; exploding it
    replaces three filtered scans of the map with one.
    """
    detectors = [_stale(), _undocumented(), _missing_review_date()]
    found = F.array(*[F.when(F.coalesce(cond, F.lit(False)), finding) for cond, finding in detectors])
    return _project(conn_map.select("app_id", "app_name",
                                    F.explode(F.filter(found, lambda g: g.isNotNull())).alias("g")))


def row_gap_rows(conn_map: DataFrame, policy: Policy) -> DataFrame:
    """The findings of blocks 3, 4 and 6."""
    return described(_from_rows(conn_map), policy)


def _unknown_owner(conn_map: DataFrame, profile: DataFrame) -> DataFrame:
    apps = conn_map.filter(F.col("owner") == "UNKNOWN").select("app_id").distinct()
    named = apps.join(profile.select("app_id", "app_name"), "app_id", "left")
    return _project(named.select("app_id", "app_name", _finding(5, "UNKNOWN_OWNER", F.lit("MEDIUM")).alias("g")))


def unknown_owner_gap_rows(conn_map: DataFrame, profile: DataFrame) -> DataFrame:
    """Block 5: one finding per connected application whose owner is exactly UNKNOWN.

    The name is the application's smallest non-null inventory name.
    """
    return described(_unknown_owner(conn_map, profile))


def _from_apps(profile: DataFrame, current: DataFrame, policy: Policy) -> DataFrame:
    """Blocks 1, 2 and 5 in one pass over the applications, without the map."""
    has = _has_product(policy)
    found = [
        F.when(F.col(tier) & ~F.coalesce(F.col(has[p]), F.lit(False)), _finding(block, "MISSING_CONNECTION", F.lit(risk), F.lit(p)))
        for tier, block, risk, products in (("high_tier", 1, "HIGH", policy.high_tier_products),
                                            ("medium_tier", 2, "MEDIUM", policy.medium_tier_products))
        for p in dict.fromkeys(products)]
    found.append(F.when(F.col("unowned") & F.col("_is_linked"), _finding(5, "UNKNOWN_OWNER", F.lit("MEDIUM"))))
    apps = profile.join(_links_by_app(current, policy), "app_id", "left")
    return _project(apps.select("app_id", "app_name", F.explode(F.filter(F.array(*found), lambda g: g.isNotNull())).alias("g")))


def _found(conn_map: DataFrame, profile: DataFrame, current: DataFrame, policy: Policy) -> DataFrame:
    return _from_apps(profile, current, policy).unionByName(_from_rows(conn_map))


def _without_repeats(findings: DataFrame) -> DataFrame:
    """One finding per (gap_type, app_id, detail): the row of the lowest block, then source key.

    An aggregate with map-side combining, so repeated findings of a hot
    application collapse before the shuffle. A detail follows from what it is
    about, so the texts are neither sorted nor shuffled.
    """
    kept = findings.groupBy("app_id", "_about", "gap_type").agg(F.min(F.struct("_block", "_link", "risk_range", "app_name")).alias("_m"))
    return kept.select("app_id", "_about", "gap_type", "_m.*")


def gap_rows(conn_map: DataFrame, profile: DataFrame, current: DataFrame, policy: Policy) -> DataFrame:
    """The findings of all detectors, repeats included, with their order key columns."""
    return described(_found(conn_map, profile, current, policy), policy)


def distinct_findings(conn_map: DataFrame, profile: DataFrame, current: DataFrame, policy: Policy) -> DataFrame:
    """All deduplicated findings without their texts, which `described` adds."""
    return _without_repeats(_found(conn_map, profile, current, policy))


def gaps_with_order(conn_map: DataFrame, profile: DataFrame, current: DataFrame, policy: Policy) -> DataFrame:
    """All deduplicated findings, with their order key columns."""
    return described(distinct_findings(conn_map, profile, current, policy), policy)


def public(gaps: DataFrame) -> DataFrame:
    """The six published gap columns."""
    return gaps.select(*GAP_COLUMNS)
