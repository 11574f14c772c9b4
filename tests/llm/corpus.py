"""Synthetic test documents and reference implementations of logic shared by several operators."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    key id data row name node index width symbol repeats start end digest priority shard part chunk count size length
    identity keep_id group_size kept fingerprint component component_id first n_links removed n_removed ids decoded
    piece sequence_id offset licenses matches score predicted original vector code copies _salt _hash _share
""".split()


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


# Covers nulls, empty and blank text, duplicate rows, one ID with two texts, special characters and a very long text.
EDGE_CASE_ROWS = [
    (101, None),
    (102, ""),
    (103, " \t\n"),
    (None, None),
    (None, random_text(1, 40)),
    (None, random_text(2, 40)),
    (104, random_text(2, 40)),
    (105, random_text(3, 40)),
    (105, random_text(3, 40)),
    (106, random_text(4, 40)),
    (106, random_text(5, 40)),
    (-7, random_text(5, 40)),
    (107, "Two words"),
    (
        108,
        "İstanbul ΣΟΦΟΣ é J̌ \x00    数据 😀 ▁ <|endoftext|> <s>  it's\r\n\x0b\x1c end "
        * 3,
    ),
    (2**62, random_text(6, 60_000)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing conflicting column with a sentinel value, plus a map column whose name needs quoting."""
    extra_columns = [
        lit("mine").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select(
        "*", *extra_columns, create_map(lit("a"), lit(1)).alias("odd.name")
    )


def assert_columns_preserved(result_df: DataFrame, replaced: Sequence[str]) -> None:
    """Assert that column names are unique and conflicting columns not in ``replaced`` keep their sentinel value."""
    assert (
        len(result_df.columns) == len(set(result_df.columns))
        and "odd.name" in result_df.columns
    )
    preserved_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in replaced
    ]
    assert {
        value for row in result_df.select(preserved_columns).collect() for value in row
    } == {"mine"}


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component, checking all pairs of row indices for edges."""
    components = [{i} for i in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return [
        min((ids[member] for member in component), key=id_order)
        for component in components
    ]
