"""Test sketches and fitted models against brute-force results, synthetic data and holdout periods."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from marketlens.analytics import polls
from marketlens.learning import (
    clustering,
    comovement,
    forecasts,
    queries,
    sectors,
    suspects,
)
from marketlens.learning.queries import DEFAULT_CUTOFF
from marketlens.sources.folder import read_table
from marketlens.tables import MARKET_LOG, PRICE_HISTORY
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import at, day, make_df, prices, quote


@pytest.fixture(scope="module")
def sample_history(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), PRICE_HISTORY)


@pytest.fixture(scope="module")
def sample_returns(sample_history):
    """Log returns with a row per calendar day and a column per coin."""
    prices_df = sample_history.where("price_usd > 0").selectExpr(
        "coin_id", "price_date", "double(price_usd) AS price"
    )
    wide = (
        prices_df.toArrow()
        .to_pandas(date_as_object=False)
        .pivot(index="price_date", columns="coin_id", values="price")
    )
    return np.log(wide.asfreq("D")).diff()


@pytest.fixture(scope="module")
def complete_returns(sample_returns):
    recent = sample_returns.tail(60).dropna(axis=1)
    return recent.loc[:, recent.nunique() > 1]


def make_price_history_df(spark, returns: dict[str, np.ndarray], gaps: float = 0):
    rng = np.random.default_rng(0)
    paths = {
        coin: np.round(100 * np.exp(np.cumsum(log_returns)), 8).tolist()
        for coin, log_returns in returns.items()
    }
    rows = [
        row
        for coin, path in paths.items()
        for row in prices(coin, path, market_cap_usd=9, volume_usd=3)
    ]
    return make_df(spark, PRICE_HISTORY, [row for row in rows if rng.random() >= gaps])


def make_high_cardinality_log(spark):
    """Build a log for days 0, 1 and 30, each with 90,000 rows and 45,000 coins, a third of them new."""
    return spark.range(270_000).selectExpr(
        "string(id div 90000 * 15000 + id % 45000) AS id",
        "timestampadd(DAY, array(0, 1, 30)[int(id div 90000)], TIMESTAMP_NTZ '2024-01-01') AS extracted_at",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01') AS last_updated",
        "if(id % 3 = 0, 0, id % 90000) AS price_change_pct_24h",
    )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    log_df = make_high_cardinality_log(spark)
    estimates = sorted(to_tuples(polls.estimate_active_coins(log_df)))
    assert [row[:2] for row in estimates] == [
        (day(0), 90_000),
        (day(1), 90_000),
        (day(30), 90_000),
    ]
    expected = [
        (45_000, 90_000, 45_000),
        (45_000, 90_000, 60_000),
        (45_000, 90_000, 60_000),
    ]
    assert np.allclose([row[2:] for row in estimates], expected, rtol=0.05)
    estimates_with_duplicates = sorted(
        to_tuples(polls.estimate_active_coins(log_df.union(log_df).repartition(3)))
    )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in estimates
    ]


def test_small_distinct_counts_are_exact(spark):
    quotes = [
        quote(None, at(), last_updated=at()),
        quote("", at(days=1)),
        quote("a", at(days=1), last_updated=at()),
    ]
    counts_df = polls.estimate_active_coins(
        make_df(spark, MARKET_LOG, quotes * 2)
    ).drop("extracted_date")
    assert_same_rows(counts_df, [(2, 0, 0, 0), (4, 2, 1, 2)])


def test_quantile_rank_error_is_within_one_percent(spark, data_root):
    quotes = [
        quote("a", at(days=n), price_change_pct_24h=value)
        for n in range(25)
        for value in range(n)
    ]
    small_df = make_df(spark, MARKET_LOG, quotes)
    for log_df in (
        make_high_cardinality_log(spark),
        small_df,
        read_table(spark, str(data_root / "sf0.01"), MARKET_LOG),
    ):
        changes_by_date = defaultdict(list)
        for date, change in to_tuples(
            log_df.selectExpr(
                "to_date(extracted_at)", "double(price_change_pct_24h)"
            ).dropna()
        ):
            changes_by_date[date].append(change)
        estimates = to_tuples(polls.compute_price_change_quantiles(log_df))
        assert {row[0]: row[1] for row in estimates} == {
            date: len(values) for date, values in changes_by_date.items()
        }
        for date, _, *quantiles in estimates:
            values = np.array(changes_by_date[date])
            for q, estimate in zip((0.05, 0.5, 0.95), quantiles):
                assert (values < estimate).mean() <= q + 0.01 and (
                    values <= estimate
                ).mean() >= q - 0.01


def test_loadings_match_first_principal_component(sample_history, complete_returns):
    eigenvalues, eigenvectors = np.linalg.eigh(complete_returns.corr())
    loadings = (
        eigenvectors[:, -1]
        * np.sqrt(eigenvalues[-1])
        * np.sign(eigenvectors[:, -1].sum())
    )
    variance_ratio = float(eigenvalues[-1] / len(loadings))
    expected = [
        (coin, loading, variance_ratio)
        for coin, loading in zip(complete_returns, loadings.tolist())
    ]
    assert_same_rows(comovement.compute_market_loadings(sample_history), expected)


def test_correlated_pairs_match_brute_force(sample_history, complete_returns):
    matrix = complete_returns.corr()
    expected = [
        (a, b, float(matrix[a][b]))
        for a, b in combinations(sorted(matrix), 2)
        if matrix[a][b] >= 0.95
    ]
    assert expected
    assert_same_rows(comovement.find_correlated_pairs(sample_history), expected)


@pytest.mark.parametrize("count", [3, 7])
def test_recovers_synthetic_sectors_despite_dominant_market_factor_gaps_and_bad_ticks(
    spark, count
):
    rng = np.random.default_rng(0)
    market_factor = rng.normal(0, 0.04, 250)
    sector_factors = rng.normal(0, 0.02, (count, 250))
    returns = {
        f"{sector}-{n}": rng.uniform(0.5, 1.5) * market_factor
        + sector_factors[sector]
        + rng.normal(0, 0.015, 250)
        for sector in range(count)
        for n in range(12)
    }
    for log_returns in list(returns.values())[::5]:
        log_returns[50:52] += [np.log(10), -np.log(10)]
    returns["0-0"] = returns["0-0"][:100]
    history_df = make_price_history_df(
        spark,
        returns | {"pegged": np.zeros(250), "young": market_factor[:10]},
        gaps=0.05,
    )

    rows = sectors.discover_sectors(history_df).collect()
    assigned = [row for row in rows if row.sector is not None]
    assert {row.coin_id for row in assigned} == returns.keys() and len(rows) == len(
        assigned
    ) + 2
    assert (
        sorted(Counter((row.coin_id[0], row.sector) for row in assigned).values())
        == [12] * count
    )
    assert all(
        row.sector_size == 12
        and row.market_correlation > 0.3
        and row.sector_affinity > 0.7
        for row in assigned
    )


def test_coins_sharing_only_market_factor_form_one_sector(spark):
    rng = np.random.default_rng(0)
    market_factor = rng.normal(0, 0.04, 200)
    history_df = make_price_history_df(
        spark, {str(n): market_factor + rng.normal(0, 0.02, 200) for n in range(150)}
    )
    assert {row.sector for row in sectors.discover_sectors(history_df).collect()} == {0}


def test_forecast_queries_report_scores(spark, data_root, capsys):
    for query in (queries.forecast_volatility, queries.predict_price_direction):
        query(spark, str(data_root / "sf0.01"))
    scores = dict(
        to_tuples(
            spark.sql(
                "SELECT * FROM volatility_scores UNION ALL SELECT * FROM direction_scores"
            )
        )
    )
    assert (
        scores["median_error"] < scores["baseline_median_error"]
        and scores["area_under_roc"] > 0.5
    )
    stderr = capsys.readouterr().err
    assert all(f"'{name}': {value}" in stderr for name, value in scores.items())


def test_profile_clusters_converge_with_low_inertia(sample_history, sample_returns):
    result = (
        clustering.cluster_profiles(sample_history)
        .toArrow()
        .to_pandas()
        .set_index("coin_id")
    )
    assert np.allclose(result.mean_move, sample_returns.abs().mean()[result.index])
    features = result[list(clustering.PROFILE_FEATURES)]
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(result.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), result.cluster].sum()
        <= 0.6 * (points.to_numpy() ** 2).sum()
    )


def test_identical_profiles_form_one_cluster(spark):
    history_df = make_price_history_df(
        spark, {"a": np.zeros(40), "b": np.zeros(40), "too short": np.zeros(30)}
    )
    assert_same_rows(
        clustering.cluster_profiles(history_df).select("coin_id", "cluster"),
        [("a", 0), ("b", 0)],
    )


def test_volatility_forecast_beats_baseline_on_holdout(sample_history, sample_returns):
    has_full_window = sample_returns.rolling(14).count().shift(-7) == 14
    actual = sample_returns.rolling(7).std().shift(-7)[has_full_window].stack()
    dates = actual.index.get_level_values("price_date").date
    holdout = actual[dates >= DEFAULT_CUTOFF]
    baseline = actual[dates < DEFAULT_CUTOFF - timedelta(days=7)].median()

    forecast = forecasts.forecast_volatility(sample_history, DEFAULT_CUTOFF)
    result = forecast.predictions.orderBy("price_date", "coin_id").toArrow().to_pandas()
    error = (result.actual_volatility - result.predicted_volatility).abs()
    baseline_error = (holdout - baseline).abs()
    assert (
        np.allclose(result.actual_volatility, holdout, atol=1e-7)
        and (result.predicted_volatility >= 0).all()
    )
    assert error.median() <= 0.9 * baseline_error.median()
    assert list(forecast.scores.values()) == pytest.approx(
        [error.median(), baseline_error.median()], rel=0.01
    )


def test_direction_forecast_beats_chance_on_holdout(sample_history, sample_returns):
    holdout = sample_returns[sample_returns.shift().notna()][
        str(DEFAULT_CUTOFF) :
    ].stack()
    forecast = forecasts.predict_direction(sample_history, DEFAULT_CUTOFF)
    result = forecast.predictions.orderBy("price_date", "coin_id").toArrow().to_pandas()
    assert result.went_up.tolist() == (holdout > 0).tolist()

    pos_probs = result.up_probability[result.went_up].to_numpy()
    neg_probs = result.up_probability[~result.went_up].to_numpy()
    roc_auc = (np.sign(pos_probs[:, None] - neg_probs).mean() + 1) / 2
    brier_score = ((result.up_probability - result.went_up) ** 2).mean()
    assert roc_auc >= 0.55 and brier_score <= 0.25
    assert list(forecast.scores.values()) == pytest.approx(
        [roc_auc, brier_score], abs=1e-4
    )


@pytest.mark.parametrize(
    "fit, days_unseen",
    [(forecasts.forecast_volatility, 1), (forecasts.predict_direction, 0)],
)
def test_forecasts_have_no_lookahead_bias(sample_history, fit, days_unseen):
    is_future = col("price_date") >= DEFAULT_CUTOFF + timedelta(days=days_unseen)
    noise = expr("CAST(1 + pmod(hash(coin_id, price_date), 50) AS decimal(22,12))")
    perturbed_df = sample_history.withColumn(
        "price_usd", when(is_future, noise).otherwise(col("price_usd"))
    )

    def predict_at_cutoff(history_df) -> dict:
        rows = to_tuples(
            fit(history_df, DEFAULT_CUTOFF).predictions.where(
                col("price_date") == DEFAULT_CUTOFF
            )
        )
        return {row[0]: row[-1] for row in rows}

    original = predict_at_cutoff(sample_history)
    perturbed = predict_at_cutoff(perturbed_df)
    assert original and original == pytest.approx(
        {coin: perturbed[coin] for coin in original}
    )


@pytest.mark.parametrize("cutoff", [day(0), day(30)])
def test_forecasts_handle_empty_or_constant_training_data(spark, cutoff):
    pegged_df = make_price_history_df(spark, {"pegged": np.zeros(50)})
    volatility_df = forecasts.forecast_volatility(pegged_df, cutoff).predictions.select(
        "predicted_volatility"
    )
    assert np.allclose(to_tuples(volatility_df), 0) and not volatility_df.isEmpty()
    assert set(
        to_tuples(
            forecasts.predict_direction(pegged_df, cutoff).predictions.select(
                "up_probability"
            )
        )
    ) == {(0.5,)}


def test_injected_feed_errors_get_highest_anomaly_scores(spark):
    rng = np.random.default_rng(0)

    def make_valid_quote(minute: int) -> dict:
        price = round(100 * rng.lognormal(0, 0.02), 4)
        measures = {
            "current_price": price,
            "market_cap": round(price * 50, 4),
            "circulating_supply": 50,
        }
        return quote(
            "a", at(minute), high_24h=104, low_24h=97, total_volume=30, **measures
        )

    # Synthetic errors. In the last one, the 24h range and market cap are consistent with the incorrect price.
    errors = [
        {"current_price": 1000},
        {"current_price": 0},
        {"market_cap": 500},
        {"total_volume": 3000},
        {"current_price": 10, "market_cap": 500, "high_24h": 10.4, "low_24h": 9.7},
    ]
    quotes = [make_valid_quote(n) | error for n, error in enumerate(errors)] + [
        *map(make_valid_quote, range(10, 300)),
        quote(None, at(300)),
    ]
    spiked_history = prices(
        "a", [100, 1000, 101], first_day=68, market_cap_usd=5000, volume_usd=30
    )

    compared_df = suspects.compare_quotes(
        make_df(spark, MARKET_LOG, quotes),
        make_df(spark, PRICE_HISTORY, spiked_history),
    )
    scored_df = suspects.score_quotes(compared_df, suspects.fit_baselines(compared_df))
    assert scored_df.where("suspicion_score >= 0").count() == len(quotes)
    assert_same_rows(
        scored_df.where("is_suspect").select("extracted_at"),
        [(at(n),) for n in range(len(errors))],
    )
