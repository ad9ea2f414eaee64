"""Define and evaluate declarative data quality checks.

A suite's row-level checks share one scan and need no shuffle. Each uniqueness check adds a count
grouped by its column, with partial aggregation combining duplicates before the shuffle.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from civiclake.functions.sql import Value, identifier, literal, aliased_exprs, sql_in

_NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double"}
_TEMPORAL_TYPES = {"date", "timestamp", "timestamp_ntz"}

# More checks per scan would produce too many aggregates for whole-stage code generation.
CHECKS_PER_SCAN = 45


@dataclass(frozen=True)
class Check:
    """A data quality expectation for a table.

    ``kind`` is one of:

    * ``row_count``: the row count is between ``low`` and ``high``;
    * ``exists``: the column exists;
    * ``not_null``: the value is not null;
    * ``unique``: the value is unique; every row with a duplicated value fails;
    * ``between``: a numeric or temporal value is between ``low`` and ``high``; NaN fails;
    * ``length``: the string length, in code points, is between ``low`` and ``high``;
    * ``in_set``: the value is one of ``values``;
    * ``not_before``: the value is not less than the value in column ``other``.

    Bounds are inclusive, and ``None`` means unbounded. Nulls are ignored except by ``not_null``.
    The check passes if the fraction of passing rows is at least ``mostly``. If ``blocking`` is
    false, a failure is only a warning.
    """

    kind: str
    column: str = "*"
    low: Value | None = None
    high: Value | None = None
    values: Collection[Value] = ()
    other: str | None = None
    mostly: float = 1.0
    blocking: bool = True


@dataclass(frozen=True)
class CheckResult:
    """Evaluated and failed row counts for a check; both are None if it could not be run."""

    check: Check
    evaluated: int | None = None
    failed: int | None = None

    @property
    def valid(self) -> bool:
        """Whether the check's kind is supported and its column exists with a compatible type."""
        return self.evaluated is not None

    @property
    def passed(self) -> bool:
        """Whether the pass rate meets the threshold. False if the check could not be run."""
        if not self.evaluated:
            return self.valid
        return (self.evaluated - self.failed) / self.evaluated >= self.check.mostly


def evaluate(df: DataFrame, checks: Sequence[Check]) -> list[CheckResult]:
    """Evaluate checks in a single Spark query. Invalid checks do not prevent others from running."""
    dtypes = dict(df.dtypes)
    runnable_checks = {
        index: check for index, check in enumerate(checks) if _can_run(check, dtypes)
    }
    row_checks = [
        (index, check)
        for index, check in runnable_checks.items()
        if check.kind != "unique"
    ]
    count_dfs = [
        _aggregate_check_counts(df, batch, dtypes)
        for batch in batched(row_checks, CHECKS_PER_SCAN)
    ]
    count_dfs += [
        _count_duplicates(df, index, check.column)
        for index, check in runnable_checks.items()
        if check.kind == "unique"
    ]
    rows = reduce(DataFrame.union, count_dfs).collect() if count_dfs else []
    counts = {index: (evaluated, failed) for index, evaluated, failed in rows}
    return [
        CheckResult(check, *counts.get(index, ())) for index, check in enumerate(checks)
    ]


def _can_run(check: Check, dtypes: dict[str, str]) -> bool:
    dtype = dtypes.get(check.column)
    bounds = [bound for bound in (check.low, check.high) if bound is not None]
    match check.kind:
        case "row_count" | "exists":
            return True
        case "not_null" | "unique":
            return dtype is not None
        case "length":
            return dtype == "string"
        case "between":
            return dtype in _NUMERIC_TYPES | _TEMPORAL_TYPES and all(
                _is_type_compatible(bound, dtype) for bound in bounds
            )
        case "in_set":
            return dtype is not None and all(
                _is_type_compatible(value, dtype) for value in check.values
            )
        case "not_before":
            return dtype is not None and dtypes.get(check.other) == dtype
    return False


def _is_type_compatible(value: Value, dtype: str) -> bool:
    if isinstance(value, str):
        return dtype == "string"
    return dtype in (
        _NUMERIC_TYPES if isinstance(value, int | float) else _TEMPORAL_TYPES
    )


def _aggregate_check_counts(
    df: DataFrame, checks: Sequence[tuple[int, Check]], dtypes: dict[str, str]
) -> DataFrame:
    struct_exprs = []
    for index, check in checks:
        evaluated, failed = _check_aggregates_sql(check, dtypes)
        struct_exprs.append(
            f"struct({index} AS place, {evaluated} AS evaluated, {failed} AS failed)"
        )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS counts").selectExpr(
        "inline(counts)"
    )


def _check_aggregates_sql(check: Check, dtypes: dict[str, str]) -> tuple[str, str]:
    column = identifier(check.column)
    match check.kind:
        case "row_count":
            return "1L", f"if({_range_predicate_sql('count(*)', check)}, 0L, 1L)"
        case "exists":
            return "1L", "0L" if check.column in dtypes else "1L"
        case "not_null":
            return "count(*)", f"count(*) - count({column})"
        case "between" if dtypes[check.column] in ("float", "double"):
            predicate = f"NOT isnan({column}) AND {_range_predicate_sql(column, check)}"
        case "between":
            predicate = _range_predicate_sql(column, check)
        case "length":
            predicate = _range_predicate_sql(f"length({column})", check)
        case "in_set":
            predicate = sql_in(column, check.values)
        case _:
            predicate = f"{column} >= {identifier(check.other)}"
    return f"count({column})", f"count_if({column} IS NOT NULL AND NOT ({predicate}))"


def _range_predicate_sql(expr: str, check: Check) -> str:
    bounds = ((">=", check.low), ("<=", check.high))
    predicates = [
        f"{expr} {op} {literal(bound)}" for op, bound in bounds if bound is not None
    ]
    return " AND ".join(predicates) or "true"


def _count_duplicates(df: DataFrame, check_index: int, column: str) -> DataFrame:
    return (
        df.selectExpr(f"{identifier(column)} AS value")
        .groupBy("value")
        .agg(*aliased_exprs(copies="count(value)"))
        .select(
            *aliased_exprs(
                place=str(check_index),
                evaluated="coalesce(sum(copies), 0)",
                failed="coalesce(sum(if(copies > 1, copies, 0)), 0)",
            )
        )
    )
