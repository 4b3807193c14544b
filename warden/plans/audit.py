"""The audit's shared intermediate results, built once per run.

`Audit` wires the operators together over one set of sources and one
policy.  Each property is a lazily built DataFrame; nothing runs until an
action.  Within one query Spark reuses identical shuffle stages, and a full
run persists the map so that every published output reads it once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from warden.operators import cleaning, gaps, mapping, remediation, scorecard
from warden.operators.skew import HotKeys, find_hot_keys
from warden.policy import Policy
from warden.session import materialize
from warden.sources.tables import Sources


class Audit:
    def __init__(self, sources: Sources, policy: Policy | None = None, *, current: DataFrame | None = None,
                 inventory: DataFrame | None = None, hot_options: dict | None = None, materialize_map: bool = False,
                 store: Callable[[DataFrame, str], DataFrame] = materialize):
        self.sources = sources
        self.policy = policy or Policy()
        self._current = current
        self._inventory = inventory
        self.hot_options = hot_options or {}
        self.materialize_map = materialize_map
        self.store = store

    @cached_property
    def hot_apps(self) -> HotKeys:
        """Applications holding a large share of the log; salted in every join keyed by app_id."""
        return find_hot_keys(self.sources.connection_log, "app_id", **self.hot_options)

    @cached_property
    def apps(self) -> DataFrame:
        return cleaning.clean_applications(self.sources.app_inventory if self._inventory is None else self._inventory)

    @cached_property
    def profile(self) -> DataFrame:
        return cleaning.app_profile(self.apps)

    @cached_property
    def current(self) -> DataFrame:
        if self._current is not None:
            return self._current
        log = self.sources.connection_log
        return cleaning.current_connections(cleaning.without_notes(log) if self.materialize_map else log)

    @cached_property
    def connections(self) -> DataFrame:
        return cleaning.clean_connections(self.current, self.policy)

    @cached_property
    def map(self) -> DataFrame:
        """The connection map; with materialize_map, written once to the shared checkpoint folder.

        Materializing pays one write of the map and saves recomputing the
        log reduction and joins for every consumer of the map in a job. Such a map
        serves findings and published tables, so its notes are left empty.
        """
        m = mapping.connection_map(self.connections, self.apps, self.sources.iam_products, hot=self.hot_apps)
        if not self.materialize_map:
            return m
        return self.store(m, "connection-map")

    @cached_property
    def required(self) -> DataFrame:
        return gaps.required_pairs(self.profile, self.policy)

    @cached_property
    def missing(self) -> DataFrame:
        return gaps.missing_pairs(self.profile, self.current, self.policy)

    @cached_property
    def gap_rows(self) -> DataFrame:
        """Every finding as often as it was detected, for readers that collapse repeats themselves."""
        return gaps.gap_rows(self.map, self.profile, self._links, self.policy)

    @cached_property
    def findings(self) -> DataFrame:
        """Each finding once, without the texts that follow from it."""
        return gaps.distinct_findings(self.map, self.profile, self._links, self.policy)

    @cached_property
    def gaps_ordered(self) -> DataFrame:
        return gaps.described(self.findings, self.policy)

    @property
    def _links(self) -> DataFrame:
        return self.map if self.materialize_map else self.current

    @cached_property
    def gaps(self) -> DataFrame:
        return gaps.public(self.gaps_ordered)

    @cached_property
    def queue_ordered(self) -> DataFrame:
        return remediation.queue_with_order(self.gaps_ordered, self.sources.remediation_rules, self.policy)

    @cached_property
    def queue(self) -> DataFrame:
        return remediation.ordered_queue(self.queue_ordered)

    @cached_property
    def scorecard(self) -> DataFrame:
        return scorecard.department_scorecard(self.apps, self.map, self.policy)
