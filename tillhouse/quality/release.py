"""Gated build (write-audit-publish): write each table as a candidate, check it, and publish only those that pass."""

import logging
from collections import Counter
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.frames import labels
from tillhouse.plans.audit import compute_control_totals, get_current_versions
from tillhouse.plans.build import draft, group_by_layer, read_sources
from tillhouse.plans.tables import MODELS
from tillhouse.quality.checks import count_failures, assign_check_status
from tillhouse.quality.suite import get_warehouse_checks
from tillhouse.session import run_concurrently
from tillhouse.settings import Run
from tillhouse.sources import Sources
from tillhouse.storage import Version, Warehouse
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CandidateBuild:
    """An unpublished build, with the failing row count of each check."""

    run: Run
    drafts: dict[str, Version]
    failures: DataFrame


@dataclass(frozen=True)
class ReleaseDecision:
    """The outcome for one candidate: ``released``, ``failed`` its own checks, or ``blocked`` by an upstream failure."""

    model: str
    failed_checks: int
    warned_checks: int
    outcome: str


@dataclass(frozen=True)
class ReleaseResult:
    """The release decision for each table, and a report that adds the row counts visible to readers afterwards."""

    decisions: list[ReleaseDecision]
    report: DataFrame

    @property
    def passed(self) -> bool:
        """Whether every table was released."""
        return all(decision.outcome == "released" for decision in self.decisions)


def run_gated_build(
    sources: Sources,
    warehouse: Warehouse,
    run: Run,
    default_severity: str = "error",
    full_refresh: bool = True,
) -> ReleaseResult:
    """Build and check the warehouse, then release the tables that are not blocked by a failed check."""
    return release(
        warehouse,
        build_candidates(sources, warehouse, run, full_refresh),
        default_severity,
    )


def build_candidates(
    sources: Sources, warehouse: Warehouse, run: Run, full_refresh: bool = True
) -> CandidateBuild:
    """Build all tables layer by layer from their upstream candidates, and run the checks.

    Without ``full_refresh``, candidates are incremental merges into the stored tables. An unpublished candidate does
    not advance its table's high-water mark, so the next run reprocesses its rows.
    """
    dfs_by_name = read_sources(sources, MODELS.values(), run)
    get_table, drafts = dfs_by_name.__getitem__, {}
    for layer in group_by_layer(MODELS.values()):
        versions = run_concurrently(
            warehouse.spark,
            lambda m: draft(warehouse, m, get_table, run, full_refresh),
            layer,
        )
        for model, version in zip(layer, versions):
            drafts[model.name] = version
            dfs_by_name[model.name] = warehouse.table(model.spec).read(version)
    return CandidateBuild(
        run, drafts, materialize(count_failures(get_table, get_warehouse_checks(run)))
    )


def release(
    warehouse: Warehouse, candidates: CandidateBuild, default_severity: str = "error"
) -> ReleaseResult:
    """Publish each candidate unless it or an upstream table failed a check. No data is copied.

    Unreleased tables keep their current version. The release can be retried with the same candidates, for example with
    ``default_severity="warn"`` once the failures have been reviewed and accepted.
    """
    status_df = assign_check_status(candidates.failures, default_severity).select(
        "model", "status"
    )
    status_counts = Counter((row.model, row.status) for row in status_df.collect())
    decisions, unreleased = [], set()
    for name, model in MODELS.items():
        outcome = (
            "failed"
            if status_counts[name, "fail"]
            else "blocked" if unreleased & set(model.inputs) else "released"
        )
        decisions.append(
            ReleaseDecision(
                name, status_counts[name, "fail"], status_counts[name, "warn"], outcome
            )
        )
        if outcome == "released":
            _publish_candidate(warehouse, name, candidates)
        else:
            unreleased.add(name)
    log.info("released %d of %d tables", len(MODELS) - len(unreleased), len(MODELS))
    return ReleaseResult(
        decisions, _build_release_report(warehouse, decisions, default_severity)
    )


def _publish_candidate(
    warehouse: Warehouse, name: str, candidates: CandidateBuild
) -> None:
    table = warehouse.table(MODELS[name].spec)
    candidate = candidates.drafts[name]
    current = table.current()
    if current is None or current.folders != candidate.folders:
        table.publish(candidate, candidates.run.at)


def _build_release_report(
    warehouse: Warehouse, decisions: list[ReleaseDecision], default_severity: str
) -> DataFrame:
    totals_df = compute_control_totals(
        warehouse, get_current_versions(warehouse).items()
    )
    decisions_df = labels(
        warehouse.spark,
        (
            {"default_severity": default_severity, **asdict(decision)}
            for decision in decisions
        ),
        "default_severity string, model string, failed_checks bigint, warned_checks bigint, outcome string",
    )
    return decisions_df.join(totals_df, "model", "left").selectExpr(
        *decisions_df.columns, "coalesce(row_count, 0) AS visible_rows"
    )
