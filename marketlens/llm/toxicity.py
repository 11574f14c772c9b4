"""A toxicity classifier trained with a counterfactual fairness penalty to reduce identity-term bias.

Abusive text often names the group it targets, so a naive classifier learns that mentioning a group is toxic. To counter
this, each identity term in a labelled sentence is swapped for the other terms in its category, and any resulting change
in score is penalized.

Sampling, feature selection, swap generation and corpus scoring run in Spark. Only the sample's selected features and
the aggregated effects of the swaps are collected to the driver for fitting.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    explode,
    expr,
    log,
    xxhash64,
    zeroifnull,
)

from marketlens.llm.batches import make_row_udf, flat_map_rows
from marketlens.llm.documents import text_bytes
from marketlens.llm.logistic import SparseDataset, fit_logistic, sigmoid
from marketlens.llm.words import words
from marketlens.session import materialize

THRESHOLD = 0.7

# Identity terms, one category per line. Terms in the same category are interchangeable in a sentence.
IDENTITY_TERMS = (
    "muslim christian jewish hindu buddhist sikh catholic protestant atheist".split(),
    "muslims christians jews hindus buddhists sikhs catholics protestants atheists".split(),
    "black white asian african european latino hispanic arab indian mexican chinese american".split(),
    "blacks whites asians africans europeans latinos hispanics arabs indians mexicans americans".split(),
    "gay lesbian bisexual queer homosexual heterosexual straight transgender nonbinary".split(),
    "woman man girl boy".split(),
    "women men girls boys".split(),
    "female male".split(),
    "deaf blind disabled autistic elderly young".split(),
    "immigrants refugees foreigners citizens locals".split(),
)

_SENTENCE_END = re.compile(r"[.!?\n]+")
_STEM_LENGTHS = (4, 5)
_PASSAGE_WORDS = 2000

# A feature's rate is its count per _RATE_WORDS words. The text length is smoothed to avoid extreme rates in short texts.
_RATE_WORDS = 500
_SMOOTHING_WORDS = 100

# The prior variance of a weight grows with the cube of its feature's G statistic, and is 1 at this value.
_UNIT_EVIDENCE = 5.0
_VARIANCE_RANGE = (1e-3, 1e3)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over word and stem rates. Long texts are split into passages and take the maximum score."""

    weights: dict[str, float]
    bias: float

    def chance(self, text: bytes) -> float:
        tokens = words(text.decode(errors="replace"))
        n_passages = len(tokens) // _PASSAGE_WORDS + 1
        bounds = (
            len(tokens) * passage // n_passages for passage in range(n_passages + 1)
        )
        return float(
            sigmoid(
                max(self._logit(tokens[start:end]) for start, end in pairwise(bounds))
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return a column with the probability that each text is toxic."""
        return make_row_udf(self.chance, "double")(text_bytes(text))

    def _logit(self, tokens: list[str]) -> float:
        return self.bias + math.fsum(
            self.weights[name] * value
            for name, value in _extract_features(tokens, self.weights).items()
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 20_000,
    max_features: int = 2_000,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    The model uses the ``max_features`` most discriminative words and stems, and features with weaker evidence are
    regularized more strongly towards zero. ``fairness`` weights the mean squared change in logit under an identity swap
    relative to the mean loss.

    Labels with a null id, a null value or no matching document are ignored. A text labelled several times, under the
    same or different ids, becomes one example with the mean label. With no examples, every text scores 0.5.
    """
    texts = docs.select(
        col(id_column).alias("id"), text_bytes(text_column).alias("data")
    )
    targets = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    )
    sample = _sample_labelled_texts(texts, targets.dropna(), max_examples)
    identity_features = sorted(
        _count_terms([term for terms in identity_terms for term in terms])
    )
    g_statistics = dict.fromkeys(identity_features, 0.0) | _select_top_features(
        sample, max_features
    )
    feature_indices = {name: index for index, name in enumerate(g_statistics)}

    examples = _build_training_set(sample, feature_indices, max_examples)
    variances = np.clip(
        (np.array(list(g_statistics.values())) / _UNIT_EVIDENCE) ** 3, *_VARIANCE_RANGE
    )
    penalty = _compute_fairness_penalty(
        sample,
        identity_terms,
        {name: feature_indices[name] for name in identity_features},
    )
    weights, bias = fit_logistic(
        examples, variances, fairness * len(examples.labels) * penalty
    )
    return ToxicityModel(
        {
            name: weight
            for name, weight in zip(feature_indices, weights.tolist())
            if weight
        },
        bias,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a ``score`` column from 0 to 1, and a ``predicted`` column that is 1 if ``score >= threshold``, else 0.

    The score depends only on the text, so duplicate rows get the same score and ids are ignored. Null and empty texts
    are scored from the model's bias alone. Existing columns with these two names are overwritten, and empty input
    returns no rows.
    """
    scored = docs.withColumn("score", model.score(text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the unmodified rows for which ``score_toxicity`` predicts 0."""
    return docs.filter(model.score(text_column) < threshold)


def _count_terms(tokens: list[str]) -> Counter[str]:
    """Count the occurrences of each word. Longer words also count towards their prefix stems."""
    return Counter(
        tokens
        + [
            word[:length]
            for length in _STEM_LENGTHS
            for word in tokens
            if len(word) > length
        ]
    )


def _extract_features(tokens: list[str], vocabulary: dict) -> dict[str, float]:
    """Return the log-scaled rate of each feature in ``vocabulary`` that occurs in ``tokens``."""
    counts = _count_terms(tokens)
    scale = _RATE_WORDS / (len(tokens) + _SMOOTHING_WORDS)
    return {
        name: math.log1p(counts[name] * scale)
        for name in sorted(counts.keys() & vocabulary.keys())
    }


def _sample_labelled_texts(texts: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample distinct texts with their mean labels. The limit bounds the broadcast, so the corpus is not shuffled."""
    mean_labels = labels.groupBy("id").agg(avg("label").alias("label"))
    matched_labels = mean_labels.join(texts.select("id").distinct(), "id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("id"), "id").limit(size)
    return materialize(
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("data")
        .agg(avg("label").alias("label"))
    )


def _select_top_features(sample: DataFrame, max_features: int) -> dict[str, float]:
    """Return the most discriminative features that occur in at least two examples, with their G statistics.

    Per-example counts are square-root scaled, since a word that occurs once in a text tends to occur again.
    """
    toxic_share = sample.selectExpr(
        "try_divide(sum(label * length(data)), sum(length(data)))"
    ).first()[0]
    if toxic_share in (None, 0, 1):
        return {}
    count_terms_udf = make_row_udf(
        lambda text: _count_terms(words(text.decode(errors="replace"))),
        "map<string, int>",
    )
    by_feature = sample.select(
        "label", explode(count_terms_udf("data")).alias("feature", "n")
    ).groupBy("feature")
    totals = by_feature.agg(
        *map(
            expr,
            [
                "count(*) AS texts",
                "sum(sqrt(n)) AS uses",
                "sum(label * sqrt(n)) AS toxic",
            ],
        )
    )
    class_stats = [
        (col("toxic"), toxic_share),
        (col("uses") - col("toxic"), 1 - toxic_share),
    ]
    g_statistic = 2 * sum(
        zeroifnull(observed * log(observed / (col("uses") * share)))
        for observed, share in class_stats
    )
    scored = totals.filter("texts > 1").select(
        "feature", F.round(g_statistic, 6).alias("evidence")
    )
    return dict(
        scored.orderBy(desc("evidence"), "feature").limit(max_features).collect()
    )


def _build_training_set(
    sample: DataFrame, numbers: dict[str, int], size: int
) -> SparseDataset:
    def vectorize(text: bytes) -> list[tuple[int, float]]:
        features = _extract_features(words(text.decode(errors="replace")), numbers)
        return [(numbers[name], value) for name, value in features.items()]

    vectorize_udf = make_row_udf(vectorize, "array<struct<feature: int, value: float>>")
    encoded = sample.select(
        xxhash64("data").alias("draw"), "label", vectorize_udf("data").alias("entries")
    )
    # Several texts can share a labelled id, so the sample may have more rows than the number of sampled ids.
    table = encoded.orderBy("draw").limit(size).toArrow()
    entries = table["entries"].combine_chunks()
    columns = [
        entries.value_parent_indices(),
        *entries.flatten().flatten(),
        table["label"],
    ]
    return SparseDataset(*(column.to_numpy() for column in columns))


def _compute_fairness_penalty(
    sample: DataFrame, identity_terms: Sequence[Sequence[str]], numbers: dict[str, int]
) -> np.ndarray:
    """Return the mean outer product ``d d'`` over all swaps, where ``d`` is a swap's change in the identity features."""
    others = {
        term: [other for other in terms if other != term]
        for terms in identity_terms
        for term in terms
    }
    sum_products = partial(_sum_swap_outer_products, others=others, numbers=numbers)
    products = flat_map_rows(
        sample, col("data"), ["label"], sum_products, "i int, j int, product double"
    )
    totals = np.zeros((len(numbers) + 1,) * 2)
    for i, j, total in (
        products.groupBy("i", "j").agg(F.round(F.sum("product"), 6)).collect()
    ):
        totals[i, j] = total
    return totals[:-1, :-1] / max(totals[-1, -1], 1)


def _sum_swap_outer_products(
    text: bytes, others: dict[str, list[str]], numbers: dict[str, int]
) -> list[tuple[int, int, float]]:
    """Return the sparse entries of ``d d'`` summed over one text's swaps. Entry (-1, -1) holds the swap count."""
    totals = Counter()
    for sentence, swapped in _generate_identity_swaps(
        text.decode(errors="replace"), others
    ):
        difference = Counter(_extract_features(swapped, numbers))
        difference.subtract(_extract_features(sentence, numbers))
        deltas = [(numbers[name], delta) for name, delta in difference.items() if delta]
        totals.update(
            {
                (i, j): left * right
                for (i, left), (j, right) in product(deltas, repeat=2)
            }
            | {(-1, -1): 1}
        )
    return [(*entry, total) for entry, total in totals.items()]


def _generate_identity_swaps(
    text: str, others: dict[str, list[str]]
) -> Iterator[tuple[list[str], list[str]]]:
    """Yield (original, swapped) word lists for every replacement of one identity term by another in each sentence."""
    for sentence in map(words, _SENTENCE_END.split(text)):
        for term in sorted(others.keys() & sentence):
            for replacement in others[term]:
                yield sentence, [
                    replacement if word == term else word for word in sentence
                ]
