"""Test audits against hand-computed results covering ties, nulls and boundaries. All data is synthetic."""

from marketlens.quality import audits
from marketlens.tables import (
    GLOBAL_LOG,
    MARKET_LOG,
    PRICE_HISTORY,
    PRICE_RECORDS,
    RANK_SNAPSHOT,
)
from tests.comparing import assert_same_rows
from tests.rows import MICROSECOND, at, day, make_df, prices, quote, version


def test_freshness_thresholds_are_exclusive(spark):
    log_rows = [
        *[quote("fresh", at(), last_updated=at(-60))] * 2,
        quote("fresh", at(-60)),
        quote("fresh", at(-120 - MICROSECOND)),
        quote("stale", at(), last_updated=at(-60 - MICROSECOND)),
        quote("unquoted", at(1 - 1440)),
        quote("dropped", at(1 - 1440 - MICROSECOND), last_updated=at()),
        quote(None, at(1)),
    ]
    assert_same_rows(
        audits.quote_freshness(make_df(spark, MARKET_LOG, log_rows)).drop(
            "last_loaded", "last_quoted"
        ),
        [
            ("fresh", 3, 1, 3600, "fresh"),
            ("stale", 1, 0, None, "stale"),
            ("unquoted", 1, 0, None, "stale"),
            ("dropped", 1, 0, None, "dropped"),
        ],
    )


def test_reconciliation_tolerates_five_percent_outside_logged_range(spark):
    daily_prices = [95, "94.999999999999", 210, "210.000000000001", None, ...]
    log_rows = [
        quote("a", at(days=n), current_price=price)
        for n in range(6)
        for price in (100, 100, 200, 0, None)
    ]
    history_df = make_df(
        spark,
        PRICE_HISTORY,
        prices("a", [*daily_prices, 1], (at().date() - day(0)).days),
    )
    statuses = ["ok", "mismatch", "ok", "mismatch", "missing", "missing"]
    assert_same_rows(
        audits.reconcile_feeds(history_df, make_df(spark, MARKET_LOG, log_rows)).drop(
            "coin_id", "history_price"
        ),
        [(at(days=n).date(), 100, 200, status) for n, status in enumerate(statuses)],
    )


def test_price_revisions_use_latest_fetch_then_highest_record_id(spark):
    incoming_rows = (
        prices("a", [9, None, 1, 7])
        + prices("a", [5])
        + prices("a", [6], extracted_at=at(-MICROSECOND))
    )
    records_df = make_df(
        spark,
        PRICE_RECORDS,
        [row | {"record_id": i} for i, row in enumerate(incoming_rows)],
    )
    existing_df = make_df(
        spark, PRICE_HISTORY, prices("a", [4, None, 0], extracted_at=at(99))
    )
    assert_same_rows(
        audits.preview_price_revisions(records_df, existing_df).drop("coin_id"),
        [
            (day(0), 3, "update", 4, 5, 25.0),
            (day(1), 1, "unchanged", None, None, None),
            (day(2), 1, "update", 0, 1, None),
            (day(3), 1, "insert", None, 7, None),
        ],
    )


def test_orphan_detection_matches_ids_exactly_and_ignores_null_ids(spark):
    history_df = make_df(
        spark, PRICE_HISTORY, prices("a", [1]) + prices("A", [1, None])
    )
    versions = [
        version("a ", 1, at(), at(5)),
        version("a ", 1, at(1440 - MICROSECOND)),
        version(None, 1, at()),
    ]
    child_tables = {
        "history": (history_df, "price_date"),
        "snapshot": (make_df(spark, RANK_SNAPSHOT, versions), "valid_from"),
    }
    log_df = make_df(
        spark, MARKET_LOG, [quote("a", at()), quote("a", at()), quote(None, at())]
    )
    assert_same_rows(
        audits.find_orphan_coins(child_tables, log_df),
        [("history", "A", 2, day(1)), ("snapshot", "a ", 2, at().date())],
    )


def test_duplicate_detection_uses_exact_timestamps_and_null_safe_equality(spark):
    log_rows = [quote("a", at()), quote("b", at()), quote(None, at())] * 2
    log_rows += [quote("b", at(), ath=0), quote("a", at(MICROSECOND))]
    duplicates_df = audits.find_duplicate_observations(
        make_df(spark, MARKET_LOG, log_rows)
    )
    assert_same_rows(duplicates_df, [("a", at(), 2, 1, False), ("b", at(), 3, 2, True)])


def test_null_count_ignores_blanks_and_zeros_and_passes_empty_table(spark):
    history_df = make_df(spark, PRICE_HISTORY, prices("", [0, None]) * 2).select(
        "coin_id", "price_usd"
    )
    null_counts_df = audits.count_nulls(
        {"history": history_df, "empty": GLOBAL_LOG.empty(spark).select("extracted_at")}
    )
    assert_same_rows(
        null_counts_df,
        [
            ("history", "coin_id", 4, 0, True),
            ("history", "price_usd", 4, 2, False),
            ("empty", "extracted_at", 0, 0, True),
        ],
    )
