"""Static row-level validation rules for quotes in the market log."""

from pyspark.sql import DataFrame

# Maps each rule name to its violation condition. A comparison with null does not count as a violation.
QUOTE_RULES = {
    "null_id": "id IS NULL",
    "null_symbol": "symbol IS NULL",
    "null_price": "current_price IS NULL",
    "null_rank": "market_cap_rank IS NULL",
    "price_not_positive": "current_price <= 0",
    "price_outside_range": "current_price < low_24h OR current_price > high_24h",
}


def with_rule_violations(market_log: DataFrame) -> DataFrame:
    """Add a ``reasons`` column with the comma-separated names of violated rules, or an empty string for valid rows."""
    violations_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in QUOTE_RULES.items()
    )
    return market_log.selectExpr("*", f"concat_ws(',', {violations_sql}) AS reasons")
