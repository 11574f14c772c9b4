"""Declarative column checks, evaluated with one scan per table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, isnotnull, isnull, when

from marketlens.operators.merge import union_all

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"

_CHECK_KEY_COLUMNS = ["table_name", "column_name", "check_name"]


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column."""

    name: str
    column: str
    allowed: tuple[object, ...] = ()

    def concerns(self) -> Column:
        """Return a predicate matching the rows that could fail this check."""
        if self.name == NOT_NULL:
            return isnull(self.column)
        if self.name == UNIQUE:
            return isnotnull(self.column)
        return isnotnull(self.column) & ~col(self.column).isin(*self.allowed)


def not_null(*columns: str) -> list[Check]:
    """Create a check for each column that counts one failure per null row."""
    return [Check(NOT_NULL, column) for column in columns]


def unique(column: str) -> Check:
    """Create a check that counts one failure per non-null value that occurs more than once."""
    return Check(UNIQUE, column)


def accepted_values(column: str, *allowed: object) -> Check:
    """Create a check that counts one failure per distinct non-null value not in ``allowed``."""
    return Check(ACCEPTED_VALUES, column, allowed)


def run_checks(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Run each table's checks and return one row per check with ``failures`` and ``passed``. Empty tables pass."""
    return evaluate_evidence(compute_check_evidence(tables, checks), checks)


def compute_check_evidence(
    tables: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[Check]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``value``, ``occurrences`` and the ``keep`` columns for each row and each check it could fail.

    Evidence is additive: the union of the evidence from a table's partitions equals that of the whole table.
    """

    def select_candidate_failures(table_name: str, df: DataFrame) -> DataFrame:
        predicates = [check.concerns() for check in checks[table_name]]
        structs = map(
            when,
            predicates,
            (
                _build_evidence_struct(table_name, check, check.column, 1)
                for check in checks[table_name]
            ),
        )
        return (
            df.filter(reduce(or_, predicates))
            .select(*keep, inline(array(*structs)))
            .filter("occurrences = 1")
        )

    return union_all(select_candidate_failures(name, df) for name, df in tables.items())


def evaluate_evidence(
    evidence: DataFrame, checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Aggregate ``evidence`` into one result per check, including checks with no evidence rows."""
    placeholders = array(
        *(
            _build_evidence_struct(name, check, "NULL", 0)
            for name in checks
            for check in checks[name]
        )
    )
    padded = evidence.unionByName(
        evidence.sparkSession.range(1, numPartitions=1).select(inline(placeholders))
    )
    value_counts = padded.groupBy(*_CHECK_KEY_COLUMNS, "value").agg(
        F.sum("occurrences").alias("occurrences")
    )
    failures_sql = f"""sum(CASE check_name WHEN '{NOT_NULL}' THEN occurrences
                                       WHEN '{UNIQUE}' THEN if(occurrences > 1, 1, 0)
                                       ELSE if(occurrences > 0, 1, 0) END) AS failures"""
    return (
        value_counts.groupBy(*_CHECK_KEY_COLUMNS)
        .agg(expr(failures_sql))
        .selectExpr("*", "failures = 0 AS passed")
    )


def _build_evidence_struct(
    table_name: str, check: Check, value_sql: str, occurrences: int
) -> Column:
    return expr(
        f"""struct('{table_name}' AS table_name, '{check.column}' AS column_name,
        '{check.name}' AS check_name, CAST({value_sql} AS string) AS value, {occurrences}L AS occurrences)"""
    )
