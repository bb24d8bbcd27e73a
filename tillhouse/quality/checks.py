"""Data quality check types and batched computation of their failure counts."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    shiftright,
    when,
)

from tillhouse.functions.money import round_to_cents, total
from tillhouse.operators.frames import labels, union_by_name
from tillhouse.plans.tables import TableProvider
from tillhouse.storage.scratch import materialize

SEVERITIES = ("error", "warn")

_UNLIMITED_ROWS = str(2**62)

# Bit mask of a value within its block. A block is a single string or 64 consecutive integers.
_BIT_MASK_SQL = "shiftleft(1L, int(coalesce(number, 0) & 63))"


@dataclass(frozen=True, kw_only=True)
class Check(ABC):
    """A data quality check on one table. If ``severity`` is unset, the run's default severity applies."""

    name: str
    model: str
    column: str = ""
    severity: str | None = None

    @abstractmethod
    def violations(self, tables: TableProvider) -> DataFrame:
        """Return the violations, for debugging a failure. An empty result means the check passes."""


@dataclass(frozen=True, kw_only=True)
class RowCheck(Check):
    """A row-level check defined by SQL predicates. A predicate that evaluates to null is treated as false.

    Attributes:
        applies: Predicate selecting the rows to check.
        fails: Predicate selecting the checked rows that fail.
        show: Expressions to select for each violation.
    """

    fails: str
    applies: str = "true"
    show: tuple[str, ...] = ("*",)

    @property
    def violated(self) -> str:
        """The SQL predicate matching rows that violate the check."""
        return f"({self.applies}) AND ({self.fails})"

    def violations(self, tables: TableProvider) -> DataFrame:
        return tables(self.model).where(self.violated).selectExpr(*self.show)


@dataclass(frozen=True)
class ValueOccurrences:
    """Each row of ``table`` counts as ``rows`` occurrences of its value and permits up to ``allowed`` occurrences."""

    table: str
    rows: int = 1
    allowed: str = "0"


@dataclass(frozen=True, kw_only=True)
class ValueCheck(Check):
    """A check that limits how often each value of a column may occur. Nulls are ignored."""

    @abstractmethod
    def evidence(self) -> list[ValueOccurrences]:
        """Return an occurrence spec per table to scan. Rows in excess of a value's maximum ``allowed`` count fail."""

    def violations(self, tables: TableProvider) -> DataFrame:
        occurrences_df = union_by_name(
            tables(spec.table).selectExpr(
                self.column, f"{spec.rows} AS rows", f"{spec.allowed} AS allowed"
            )
            for spec in self.evidence()
        )
        return (
            _aggregate_failures_by_value(occurrences_df.dropna(), [self.column])
            .where("failing_rows > 0")
            .drop("rows")
        )


@dataclass(frozen=True, kw_only=True)
class Unique(ValueCheck):
    """Check that the column has no duplicate values."""

    name: str = "unique"

    def evidence(self) -> list[ValueOccurrences]:
        return [ValueOccurrences(self.model, allowed="1")]


@dataclass(frozen=True, kw_only=True)
class AcceptedValues(ValueCheck):
    """Check that every value is in the ``accepted`` list."""

    name: str = "accepted_values"
    accepted: tuple[str, ...]

    def evidence(self) -> list[ValueOccurrences]:
        accepted_sql = ", ".join(map(repr, self.accepted))
        return [
            ValueOccurrences(
                self.model,
                allowed=f"if({self.column} IN ({accepted_sql}), {_UNLIMITED_ROWS}, 0)",
            )
        ]


@dataclass(frozen=True, kw_only=True)
class ForeignKey(ValueCheck):
    """Check that every value exists in the parent table's column of the same name.

    Both sides are grouped by value instead of joined, so hot keys are partially aggregated before the shuffle.
    """

    name: str = "relationships"
    parent: str

    def evidence(self) -> list[ValueOccurrences]:
        return [
            ValueOccurrences(self.model),
            ValueOccurrences(self.parent, rows=0, allowed=_UNLIMITED_ROWS),
        ]


@dataclass(frozen=True, kw_only=True)
class TotalsMatch(Check):
    """Check that two tables' totals match within a tolerance. A null total fails, so an empty table cannot pass."""

    amount: str
    other_model: str
    other_amount: str
    tolerance: Decimal

    def compare(self, tables: TableProvider) -> DataFrame:
        """Return one row with ``total``, ``other_total``, their ``discrepancy`` and an ``agree`` flag."""
        model_df = tables(self.model).select(col(self.amount).alias("ours"))
        other_df = tables(self.other_model).select(
            col(self.other_amount).alias("theirs")
        )
        discrepancy = round_to_cents(F.abs(total("ours") - total("theirs")))
        return union_by_name([model_df, other_df]).agg(
            total("ours").alias("total"),
            total("theirs").alias("other_total"),
            discrepancy.alias("discrepancy"),
            coalesce(discrepancy <= self.tolerance, lit(False)).alias("agree"),
        )

    def violations(self, tables: TableProvider) -> DataFrame:
        return self.compare(tables).where("NOT agree").drop("agree")


def not_null(model: str, column: str) -> RowCheck:
    """Create a check that the column has no nulls. Empty strings pass."""
    return RowCheck(
        name="not_null", model=model, column=column, fails=f"{column} IS NULL"
    )


def accepted_range(
    model: str, column: str, min_value: int, max_value: int | None = None
) -> RowCheck:
    """Create a check that every non-null value of the column is within the inclusive bounds."""
    fail_condition = (
        f"{column} < {min_value}"
        if max_value is None
        else f"{column} NOT BETWEEN {min_value} AND {max_value}"
    )
    return RowCheck(
        name="accepted_range",
        model=model,
        column=column,
        applies=f"{column} IS NOT NULL",
        fails=fail_condition,
    )


def count_failures(tables: TableProvider, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``checked_rows``, ``failing_rows`` and, for value checks, ``failing_values``.

    Each table is scanned once for all its row and value checks. Value checks share one shuffle and eagerly prescreen
    the values in blocks. A table is rescanned only if a block's failures have to be counted per value.
    """
    if not checks:
        raise ValueError("there is nothing to check")
    row_checks = defaultdict(dict)
    value_checks = {}
    count_dfs = []
    for check_id, check in enumerate(checks):
        if isinstance(check, RowCheck):
            row_checks[check.model][check_id] = check
        elif isinstance(check, ValueCheck):
            value_checks[check_id] = check
        else:
            count_dfs.append(
                check.violations(tables).selectExpr(
                    f"{check_id} AS check_id", "count(*) AS failing_rows"
                )
            )
    value_check_tables = {
        spec.table for check in value_checks.values() for spec in check.evidence()
    }
    shared_scan_checks = {
        model: row_checks.pop(model)
        for model in sorted(value_check_tables & set(row_checks))
    }
    count_dfs += [
        _count_row_failures(tables(model), model_checks)
        for model, model_checks in row_checks.items()
    ]
    if value_checks:
        count_dfs.append(
            _count_value_failures(tables, value_checks, shared_scan_checks)
        )

    metadata_df = labels(
        count_dfs[0].sparkSession,
        (
            {
                "check_id": i,
                "check_name": c.name,
                "model": c.model,
                "column_name": c.column,
                "severity": c.severity,
            }
            for i, c in enumerate(checks)
        ),
        "check_id int, check_name string, model string, column_name string, severity string,"
        " checked_rows bigint, failing_rows bigint, failing_values bigint",
    )
    metadata_aggs = [
        f"max({column}) AS {column}"
        for column in ("check_name", "model", "column_name", "severity")
    ]
    count_aggs = [
        f"coalesce(sum({column}), 0) AS {column}"
        for column in ("checked_rows", "failing_rows", "failing_values")
    ]
    return (
        union_by_name([metadata_df, *count_dfs])
        .groupBy("check_id")
        .agg(*map(expr, metadata_aggs + count_aggs))
        .drop("check_id")
    )


def assign_check_status(
    failures_df: DataFrame, default_severity: str = "error"
) -> DataFrame:
    """Resolve each check's severity and derive its status from its failure count: ``pass``, ``warn`` or ``fail``."""
    if default_severity not in SEVERITIES:
        raise ValueError(f"the severity is 'error' or 'warn', not {default_severity!r}")
    severity = coalesce("severity", lit(default_severity))
    status = (
        when(col("failing_rows") == 0, "pass")
        .when(severity == "warn", "warn")
        .otherwise("fail")
    )
    return failures_df.select(
        "check_name",
        "model",
        "column_name",
        severity.alias("severity"),
        "failing_rows",
        status.alias("status"),
    )


def _count_row_failures(
    df: DataFrame, checks: dict[int, RowCheck], weight: str = "1"
) -> DataFrame:
    def count_if_sql(condition: str) -> str:
        return f"sum(if({condition}, {weight}, 0))"

    result_structs = ", ".join(
        f"struct({i} AS check_id, {count_if_sql(c.applies)} AS checked_rows, {count_if_sql(c.violated)} AS failing_rows)"
        for i, c in checks.items()
    )
    return df.selectExpr(f"array({result_structs}) AS results").select(
        inline("results")
    )


def _count_value_failures(
    tables: TableProvider,
    checks: dict[int, ValueCheck],
    shared_scan_checks: dict[str, dict[int, RowCheck]],
) -> DataFrame:
    """Count failures for the value checks and, in the same scans, for the row checks in ``shared_scan_checks``.

    Each row's row-check outcomes are encoded as a string and aggregated as an extra value with a negative ``check_id``.
    """
    value_specs = [
        (i, check.column, spec)
        for i, check in checks.items()
        for spec in check.evidence()
    ]
    outcome_specs, outcome_checks = [], {}
    for model_index, (model, model_checks) in enumerate(shared_scan_checks.items(), 1):
        outcome_specs.append(
            (-model_index, _encode_outcomes_sql(model_checks), ValueOccurrences(model))
        )
        outcome_checks |= _rewrite_checks_on_outcomes(model_checks, -model_index)
    prescreened_df = materialize(
        _prescreen_blocks(_collect_occurrences(tables, value_specs + outcome_specs))
    )

    value_counts_df = prescreened_df.where("check_id >= 0")
    count_dfs = [
        value_counts_df.select(
            "check_id", "checked_rows", "failing_rows", "failing_values"
        )
    ]
    if shared_scan_checks:
        count_dfs.append(
            _count_row_failures(
                prescreened_df.where("check_id < 0"),
                outcome_checks,
                weight="checked_rows",
            )
        )
    unresolved_df = value_counts_df.where("limited IS NOT NULL")
    unresolved_ids = {
        row.check_id for row in unresolved_df.select("check_id").distinct().collect()
    }
    if unresolved_ids:
        # Parent tables need no rescan: their values are already excluded from each block's `limited` bitmap.
        rescan_specs = [
            (i, column, spec)
            for i, column, spec in value_specs
            if i in unresolved_ids and spec.allowed != _UNLIMITED_ROWS
        ]
        count_dfs.append(
            _count_exact_failures(
                _collect_occurrences(tables, rescan_specs), unresolved_df
            )
        )
    return union_by_name(count_dfs)


def _encode_outcomes_sql(checks: dict[int, RowCheck]) -> str:
    """Build SQL encoding a row's outcomes as a string with one character per check: (f)ailed, (p)assed or (s)kipped."""
    outcome_exprs = (
        f"CASE WHEN {c.violated} THEN 'f' WHEN {c.applies} THEN 'p' ELSE 's' END"
        for c in checks.values()
    )
    return f"concat({', '.join(outcome_exprs)})"


def _rewrite_checks_on_outcomes(
    checks: dict[int, RowCheck], check_id: int
) -> dict[int, RowCheck]:
    """Rewrite the checks as predicates on the :func:`_encode_outcomes_sql` strings aggregated under ``check_id``."""
    outcome_exprs = {
        i: f"substr(text, {position}, 1)" for position, i in enumerate(checks, 1)
    }
    return {
        i: replace(
            check,
            applies=f"check_id = {check_id} AND {outcome_exprs[i]} <> 's'",
            fails=f"{outcome_exprs[i]} = 'f'",
        )
        for i, check in checks.items()
    }


def _prescreen_blocks(occurrences_df: DataFrame) -> DataFrame:
    """Return one row per unresolved block and per outcome string, plus one per check summing its resolved blocks.

    A block is a single string or a bitmap of 64 consecutive integers, which avoids shuffling IDs individually. A block
    is resolved (its failure count is known) if all its values are unlimited, all are forbidden, or none is duplicated.
    Unresolved blocks keep the bitmap of their ``limited`` values, since only those can fail.
    """

    def bitmap_sql(condition: str) -> str:
        return f"bit_or(if({condition}, {_BIT_MASK_SQL}, 0))"

    seen_bits, allowed_bits, unlimited_bits = map(
        bitmap_sql, ("rows > 0", "allowed > 0", f"allowed = {_UNLIMITED_ROWS}")
    )
    blocks_df = occurrences_df.groupBy("check_id", "word", "text").agg(
        F.sum("rows").alias("checked_rows"),
        expr(seen_bits).alias("seen"),
        expr(f"{seen_bits} & ~{unlimited_bits}").alias("limited"),
        expr(f"{seen_bits} & ~{allowed_bits}").alias("forbidden"),
    )
    is_resolved = expr(
        "check_id >= 0 AND (limited = 0 OR forbidden = seen OR checked_rows = bit_count(seen))"
    )
    failing_rows = expr("if(forbidden = seen, checked_rows, bit_count(forbidden))")
    unresolved_keys = (
        when(~is_resolved, col(column)).alias(column)
        for column in ("word", "text", "limited")
    )
    return blocks_df.groupBy("check_id", *unresolved_keys).agg(
        F.sum("checked_rows").alias("checked_rows"),
        F.sum(when(is_resolved, failing_rows)).alias("failing_rows"),
        F.sum(when(is_resolved, bit_count("forbidden"))).alias("failing_values"),
    )


def _count_exact_failures(
    occurrences_df: DataFrame, unresolved_df: DataFrame
) -> DataFrame:
    blocks_df = unresolved_df.selectExpr(
        "check_id AS _check_id", "word AS _word", "text AS _text", "limited"
    )
    join_condition = f"check_id = _check_id AND word <=> _word AND text <=> _text AND (limited & {_BIT_MASK_SQL}) <> 0"
    per_value_df = _aggregate_failures_by_value(
        occurrences_df.join(blocks_df, expr(join_condition), "semi"),
        ["check_id", "number", "text"],
    )
    return per_value_df.selectExpr(
        "check_id", "failing_rows", "int(failing_rows > 0) AS failing_values"
    )


def _collect_occurrences(
    tables: TableProvider, specs: Sequence[tuple[int, str, ValueOccurrences]]
) -> DataFrame:
    specs_by_table = defaultdict(list)
    for check_id, column, spec in specs:
        specs_by_table[spec.table].append((check_id, column, spec))
    occurrences_df = union_by_name(
        _collect_table_occurrences(tables(name), table_specs)
        for name, table_specs in specs_by_table.items()
    )
    return occurrences_df.withColumn("word", shiftright("number", 6))


def _collect_table_occurrences(
    df: DataFrame, specs: Sequence[tuple[int, str, ValueOccurrences]]
) -> DataFrame:
    """Unpivot one table into value occurrences. IDs, which make up most of the values, are shuffled as integers."""
    dtypes, stack_args = dict(df.dtypes), []
    for check_id, column, spec in specs:
        number_expr, text_expr = (
            (column, "NULL") if dtypes.get(column) == "bigint" else ("NULL", column)
        )
        stack_args.append(
            f"{check_id}, bigint({number_expr}), string({text_expr}), {spec.rows}, bigint({spec.allowed})"
        )
    unpivoted_df = df.selectExpr(f"stack({len(stack_args)}, {', '.join(stack_args)})")
    return unpivoted_df.toDF("check_id", "number", "text", "rows", "allowed").dropna(
        "all", subset=["number", "text"]
    )


def _aggregate_failures_by_value(
    occurrences_df: DataFrame, group_columns: list[str]
) -> DataFrame:
    excess_rows = greatest(F.sum("rows") - F.max("allowed"), lit(0))
    return occurrences_df.groupBy(*group_columns).agg(
        F.sum("rows").alias("rows"), excess_rows.alias("failing_rows")
    )
