"""Test queries with no SQL equivalent against pandas, using edge-case tables with ties, nulls and duplicates."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from marketlens.catalog import discover_queries
from marketlens.learning.queries import DEFAULT_CUTOFF
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, seed=5, unbroken_series=True)
    return data_dir


@pytest.fixture(scope="module")
def run(spark, odd_dir):
    return (
        lambda name: discover_queries()[name](spark, str(odd_dir))
        .toArrow()
        .to_pandas(date_as_object=False)
    )


@pytest.fixture(scope="module")
def log(odd_dir) -> pd.DataFrame:
    df = pd.read_parquet(odd_dir / "raw_coins_markets.parquet")
    return df.assign(day=df.extracted_at.dt.normalize())


@pytest.fixture(scope="module")
def returns(odd_dir) -> pd.DataFrame:
    """Log returns with a row per calendar day and a column per coin."""
    df = pd.read_parquet(odd_dir / "raw_price_history.parquet")
    df = df.astype({"price_date": "datetime64[ms]", "price_usd": float})
    wide = df.pivot(index="price_date", columns="coin_id", values="price_usd").asfreq(
        "D"
    )
    return np.log(wide[wide > 0]).diff()


@pytest.fixture(scope="module")
def correlations(returns) -> pd.DataFrame:
    recent = returns.tail(60).dropna(axis=1)
    return recent.loc[:, recent.nunique() > 1].corr()


def test_active_coins(run, log):
    result = run("approx_active_coins").set_index("extracted_date")
    assert result.row_count.to_dict() == log.groupby("day").size().to_dict()
    for day, row in result.iterrows():
        assert row.coins == log.id[log.day == day].nunique()
        assert row.quotes == len(
            log.loc[log.day == day, ["id", "last_updated"]].dropna().drop_duplicates()
        )
        assert (
            row.coins_30d
            == log.id[log.day.between(day - pd.Timedelta(days=29), day)].nunique()
        )


def test_change_quantiles(run, log):
    result = run("approx_change_quantiles")
    assert result.row_count.sum() == log.price_change_pct_24h.count()
    for row in result.itertuples():
        values = (
            log.price_change_pct_24h[log.day == row.extracted_date]
            .dropna()
            .astype(float)
        )
        for q, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            assert (values < estimate).mean() <= q + 0.01 and (
                values <= estimate
            ).mean() >= q - 0.01


def test_market_factor(run, correlations):
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    loadings = (
        eigenvectors[:, -1]
        * np.sqrt(eigenvalues[-1])
        * np.sign(eigenvectors[:, -1].sum())
    )
    result = run("market_factor_loadings").set_index("coin_id").loading
    assert result.to_dict() == pytest.approx(dict(zip(correlations, loadings)))


def test_correlated_pairs(run, correlations):
    pairs = combinations(sorted(correlations), 2)
    expected = {
        (a, b): correlations[a][b] for a, b in pairs if correlations[a][b] >= 0.95
    }
    result = run("approx_correlated_pairs").set_index(["coin_a", "coin_b"]).correlation
    assert (
        expected
        and len(result) == len(expected)
        and result.to_dict() == pytest.approx(expected)
    )


def test_sectors(run, returns):
    result = run("discover_coin_sectors").set_index("coin_id")
    assert (
        result.sector.notna().to_dict()
        == ((returns.count() >= 30) & (returns.nunique() > 1)).to_dict()
    )
    assert result.index.is_unique and result.sector["twin-1"] == result.sector["twin-2"]


def test_profile_clusters(run, returns):
    result = run("cluster_coin_profiles").set_index("coin_id")
    assert result.mean_move.to_dict() == pytest.approx(
        returns.abs().mean()[returns.count() >= 30].to_dict()
    )
    assert set(result.cluster) == {0, 1, 2, 3}


def test_volatility_forecast(run, returns):
    expected = (
        returns.rolling(7)
        .std()
        .shift(-7)[returns.rolling(14).count().shift(-7) == 14][str(DEFAULT_CUTOFF) :]
    )
    result = run("forecast_volatility").set_index(["price_date", "coin_id"])
    assert result.actual_volatility.to_dict() == pytest.approx(
        expected.stack().to_dict(), abs=1e-6
    )
    assert result.predicted_volatility.between(0, np.inf, inclusive="left").all()


def test_direction_forecast(run, returns):
    holdout = returns[returns.shift().notna()][str(DEFAULT_CUTOFF) :].stack()
    result = run("predict_price_direction").set_index(["price_date", "coin_id"])
    assert (
        result.went_up.to_dict() == (holdout > 0).to_dict()
        and result.up_probability.between(0, 1).all()
    )


def test_suspect_scores(run, log):
    result = run("score_suspect_quotes")
    assert (
        result.groupby("coin_id", dropna=False).size().tolist()
        == log.groupby("id", dropna=False).size().tolist()
    )
    assert (
        result.suspicion_score.between(0, np.inf, inclusive="left").all()
        and result.suspicion_score.nunique() > 1
    )
