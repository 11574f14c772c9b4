"""Test the data quality checks, including failure cases."""

from marketlens.models.ranks import UP
from marketlens.quality.checks import accepted_values, not_null, run_checks, unique
from marketlens.quality.suite import SUITE
from tests.comparing import assert_same_rows
from tests.rows import make_df_from_tuples

CHECKS = [*not_null("id"), unique("id"), accepted_values("direction", UP)]


def test_not_null_counts_rows_and_other_checks_count_distinct_values(spark):
    rows = zip(["a", "a", "a", "", None, None], [UP, "UP", "UP", None, UP, UP])
    tables = {
        "dirty": make_df_from_tuples(spark, rows, id="string", direction="string"),
        "empty": make_df_from_tuples(spark, [], id="string", direction="string"),
    }
    assert_same_rows(
        run_checks(tables, dict.fromkeys(tables, CHECKS)),
        [
            ("dirty", "id", "not_null", 2, False),
            ("dirty", "id", "unique", 1, False),
            ("dirty", "direction", "accepted_values", 1, False),
            *(("empty", check.column, check.name, 0, True) for check in CHECKS),
        ],
    )


def test_suite_has_24_checks():
    assert sum(map(len, SUITE.values())) == 24
