"""Compare skew-resistant operators with brute-force results on small datasets with a hot key, nulls and ties."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.asof import join_as_of
from marketlens.operators.components import connected_components
from marketlens.operators.distribution import medians, with_rank
from marketlens.operators.groups import with_group_aggregate, cross_join_single_row
from marketlens.operators.merge import upsert
from marketlens.operators.recurrences import (
    with_exponential_averages,
    with_running_rank,
)
from marketlens.operators.sequences import collapse_runs, with_neighbours
from marketlens.operators.similarity import choose_lsh_parameters, find_similar_pairs
from marketlens.operators.top import first_per_group, desc_nulls_first, max_struct
from marketlens.operators.vectors import principal_axes
from marketlens.tables import TIME
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import at, make_df_from_tuples

SLICE_WIDTHS = [
    timedelta(seconds=1),
    timedelta(minutes=1),
    timedelta(minutes=7),
    timedelta(days=400),
]


@pytest.fixture(scope="module")
def timelines():
    """Return each key's ``(time, state, amount)`` rows in time order."""
    rng = random.Random(0)
    sizes = {"hot": 600, "steady": 80, None: 30, "single": 1}
    states = {"steady": [1], "hot": [None, 1, 1, 1, 1, 1, 1, 2]}
    return {
        key: [
            (
                at(second / 60),
                rng.choice(states.get(key, [None, 1])),
                rng.randrange(100),
            )
            for second in sorted(rng.sample(range(7000, 10_000), size))
        ]
        for key, size in sizes.items()
    }


def make_timeline_df(spark, timelines):
    rows = [(key, *row) for key, timeline in timelines.items() for row in timeline]
    return make_df_from_tuples(
        spark,
        random.Random(1).sample(rows, len(rows)),
        key="string",
        t=TIME,
        state="int",
        amount="int",
    )


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_with_neighbours_is_independent_of_slice_width(spark, timelines, width):
    result_df = with_neighbours(
        make_timeline_df(spark, timelines),
        "key",
        "t",
        {"before": "state"},
        {"after": "t"},
        width,
    )
    padding = [(None, None, None)]
    expected = [
        (key, *row, prev_row[1], next_row[0])
        for key, rows in timelines.items()
        for prev_row, row, next_row in zip(padding + rows, rows, rows[1:] + padding)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_collapse_runs_is_independent_of_slice_width(spark, timelines, width):
    expected = []
    for key, rows in timelines.items():
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[1])]
        for prev_run, run, next_run in zip([None] + runs, runs, runs[1:] + [None]):
            total = sum(row[2] for row in run)
            expected.append(
                (
                    key,
                    *run[0][:2],
                    prev_run is None,
                    prev_run and prev_run[0][1],
                    next_run and next_run[0][0],
                    total,
                )
            )
    runs = collapse_runs(
        make_timeline_df(spark, timelines),
        "key",
        "t",
        ["state"],
        {"amount": F.sum},
        width,
    )
    columns = [
        "key",
        "t",
        "state",
        "previous IS NULL",
        "previous.state AS before",
        "ended_at",
        "amount",
    ]
    assert_same_rows(runs.selectExpr(*columns), expected)


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
@pytest.mark.parametrize("width", SLICE_WIDTHS[1:])
def test_as_of_join_matches_latest_reading_within_tolerance(
    spark, width, broadcast_rows
):
    events = [at(half_minutes / 2) for half_minutes in range(500)] + [
        at(70) + timedelta(microseconds=1)
    ]
    readings = [at(minutes) for minutes in (10, 100, 100.5, 101, 130, 190)]
    tolerance = timedelta(hours=1)
    input_dfs = make_df_from_tuples(spark, zip(events), e=TIME), make_df_from_tuples(
        spark, zip(readings), r=TIME
    )
    joined_df = join_as_of(*input_dfs, "e", "r", tolerance, width, broadcast_rows)
    assert_same_rows(
        joined_df,
        [
            (e, max((r for r in readings if e - tolerance <= r <= e), default=None))
            for e in events
        ],
    )


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(0)
    return {
        "one": [5.0],
        "two apart": [-1e-300, 1e300],
        "tied": [0.0] * 50,
        "half tied": [0.0] * 40 + [rng.uniform(1, 2) for _ in range(40)],
        "one band": [1 + rng.random() * 1e-6 for _ in range(101)],
        "spread": [
            rng.choice([-1, 0, 1]) * round(rng.lognormvariate(0, 3), 1) + 0.0
            for _ in range(400)
        ],
    }


def make_sample_df(spark, samples):
    rows = [
        (group, n, value)
        for group, values in samples.items()
        for n, value in enumerate(values)
    ]
    return make_df_from_tuples(spark, rows, g="string", n="int", x="double")


def test_medians_are_exact(spark, samples):
    result_df = medians(
        make_sample_df(spark, samples | {"null": [None]}),
        "g",
        "x",
        "median",
        {"rising": "int(x > 0)"},
    )
    expected = [
        (g, sum(x > 0 for x in values), statistics.median(values))
        for g, values in samples.items()
    ]
    assert sorted(to_tuples(result_df)) == sorted(expected)


def test_tied_values_get_same_rank(spark, samples):
    expected = [
        (g, n, x, 1 + sum(other > x for other in values))
        for g, values in samples.items()
        for n, x in enumerate(values)
    ]
    assert_same_rows(
        with_rank(make_sample_df(spark, samples), "g", "x", "rank", spread_by="n"),
        expected,
    )


def test_group_aggregate_is_added_to_every_row_of_salted_group(spark):
    rows = [("hot", n) for n in range(5, 9000)] + [("cold", 1), (None, 0)]
    result_df = with_group_aggregate(
        make_df_from_tuples(spark, rows, g="string", n="int"),
        ["g"],
        "least",
        F.min,
        "n",
        "n",
    )
    assert_same_rows(result_df, [(g, n, {"hot": 5, "cold": 1}.get(g)) for g, n in rows])


def test_cross_join_single_row_distinguishes_null_row_from_empty_input(spark):
    df = spark.range(2)
    assert_same_rows(
        cross_join_single_row(df, make_df_from_tuples(spark, [(None,)], x="int")),
        [(0, None), (1, None)],
    )
    assert cross_join_single_row(df, make_df_from_tuples(spark, [], x="int")).isEmpty()


def test_window_and_aggregate_select_same_max_row(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.randrange(40),
            rng.choice([None, 1, 2]),
            rng.choice([None, "", "～", "🚀"]),
        )
        for _ in range(100)
    ]
    df = make_df_from_tuples(spark, rows, g="int", a="int", b="string")
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value or type(value)()) for value in row]
    )
    expected = {row[0]: row for row in sorted_rows}.values()
    assert_same_rows(first_per_group(df, ["g"], desc_nulls_first("a", "b")), expected)
    assert_same_rows(
        df.groupBy("g")
        .agg(max_struct(["a", "b"]).alias("r"))
        .select("g", "r.a", "r.b"),
        expected,
    )


def test_upsert_matches_null_keys_and_writes_nulls(spark):
    target_df = make_df_from_tuples(
        spark, [("a", 1), (None, 2), ("b", 3)], key="string", value="int"
    )
    updates_df = make_df_from_tuples(
        spark, [("a", None), (None, 5), ("c", 6)], key="string", value="int"
    )
    assert_same_rows(
        upsert(target_df, updates_df, ["key"]),
        [("a", None), (None, 5), ("b", 3), ("c", 6)],
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(1000), 1000)
    chain = nodes[:300]
    star = nodes[300:700]
    random_nodes = nodes[700:]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    edges += [tuple(rng.choices(random_nodes, k=2)) for _ in range(200)]

    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(
            make_df_from_tuples(spark, edges * 2, a="int", b="int"), "a", "b"
        ),
        expected,
    )


def test_exponential_averages_carry_state_across_blocks(spark):
    rng = random.Random(0)
    series = {
        "long": [rng.lognormvariate(0, 4) for _ in range(3000)],
        "fading": [9e9] + [0.0] * 1100,
        "one": [-2.0],
    }
    spans = {"fast": 2, "week": 7, "slow": 2000}
    expected = []
    for key, values in series.items():
        averages = [values[0]] * len(spans)
        for n, value in enumerate(values):
            averages = [
                prev + 2 / (span + 1) * (value - prev)
                for prev, span in zip(averages, spans.values())
            ]
            expected.append((key, n, value, *averages))
    assert_same_rows(
        with_exponential_averages(make_sample_df(spark, series), "g", "n", "x", spans),
        expected,
    )


def test_exponential_average_of_constant_series_is_exact(spark):
    ema_df = with_exponential_averages(
        make_sample_df(spark, {"pegged": [0.1] * 700}), "g", "n", "x", {"ema": 30}
    )
    assert set(to_tuples(ema_df.select("ema"))) == {(0.1,)}


def test_running_rank_counts_only_earlier_and_strictly_better_rows(spark):
    ranks = random.Random(0).choices(range(1, 30), k=200)
    df = make_df_from_tuples(
        spark,
        [("a", n, rank) for n, rank in enumerate(ranks)],
        g="string",
        n="int",
        final="int",
    )
    expected = [
        ("a", n, rank, 1 + sum(other < rank for other in ranks[:n]))
        for n, rank in enumerate(ranks)
    ]
    assert_same_rows(with_running_rank(df, "g", "n", "final", "running"), expected)


def make_vector_df(spark, points):
    rows = [(f"v{index:04d}", point) for index, point in enumerate(points.tolist())]
    return spark.createDataFrame(rows, "key string, v array<double>")


def test_principal_axes_match_numpy_svd(spark):
    points = np.random.default_rng(0).standard_normal((200, 6)) * [6, 5, 4, 3, 2, 1]
    axes, eigenvalues = principal_axes(make_vector_df(spark, points), "v", 6, 2)
    _, singular_values, vt = np.linalg.svd(points)
    assert np.allclose(eigenvalues, singular_values[:2] ** 2) and np.allclose(
        abs(vt[:2] @ axes), np.eye(2)
    )


@pytest.mark.parametrize("bucket_size, tile_size", [(256, 4096), (4, 50)])
def test_similar_pairs_have_high_recall_and_no_duplicates_or_false_positives(
    spark, bucket_size, tile_size
):
    rng = np.random.default_rng(0)
    originals = rng.standard_normal((200, 20))
    duplicates = np.tile(originals[0], (200, 1))
    points = np.vstack(
        [originals, originals + 0.3 * rng.standard_normal((200, 20)), duplicates]
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cosines = points @ points.T
    expected = {
        (f"v{i:04d}", f"v{j:04d}"): cosines[i, j]
        for i, j in combinations(range(600), 2)
        if cosines[i, j] >= 0.95
    }

    vectors_df = make_vector_df(spark, points)
    pairs_df = find_similar_pairs(
        vectors_df, "key", "v", 20, 0.95, bucket_size=bucket_size, tile_size=tile_size
    )
    rows = to_tuples(pairs_df)
    actual = {(left_key, right_key): cosine for left_key, right_key, cosine in rows}
    assert len(actual) == len(rows)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    missed = expected.keys() - actual.keys()
    assert len(missed) <= 2 and all(expected[pair] < 0.99 for pair in missed)


def test_lsh_hash_bits_increase_with_vector_count():
    assert [
        choose_lsh_parameters(count, 0.95, 0.002, 256)[1]
        for count in (0, 300, 10**6, 10**9)
    ] == [1, 1, 12, 22]
