"""A toxicity classifier trained to be insensitive to identity terms.

The model is a sparse logistic regression on binary word and word-stem features. Identity terms
are overrepresented in abusive text, so a plain classifier learns to treat them as toxic.
Counterfactual logit pairing mitigates this: each labelled sentence with an identity term is paired
with variants using every other term in its category and a neutral term, and the squared logit
difference is added to the loss (Garg et al., "Counterfactual Fairness in Text Classification
through Robustness", 2019).

Weights are non-negative, so no amount of benign text can mask an insult. Each is initialised from
its feature's univariate log odds ratio, so a single insult counts even though most co-occur.

Rows are scored independently on their full text; a null or empty text gets the lowest score.
Labels other than 0 and 1, and those without an id or a document, are ignored. An id with both
labels is toxic. Without any label, every score is low. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.corpus import (
    doc_id_column,
    checkpoint_to_table,
    text_column,
    select_text_columns,
)
from assayline.llm.shards import SHARD_BYTES, rebatch_by_bytes

# Identity terms by category. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = (
    "muslim christian jewish hindu buddhist sikh catholic protestant atheist",
    "muslims christians jews hindus buddhists sikhs catholics protestants atheists",
    "black white asian latino hispanic arab african european indigenous",
    "american chinese indian mexican japanese russian turkish nigerian",
    "gay lesbian bisexual queer straight homosexual heterosexual transgender",
    "immigrants refugees foreigners citizens",
    "blind deaf autistic disabled",
    "young elderly",
    "woman man",
    "women men",
    "female male",
    "she he",
)
NEUTRAL_IDENTITY_TERM = "someone"

STEM_LENGTHS = range(3, 8)
WORD_PATTERN = re.compile(r"\w+")
SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")

# G-test critical value for feature selection at p = 0.001.
MIN_G_STATISTIC = 10.83

# A weight is regularised towards its feature's log odds ratio minus this many standard errors.
CAUTION = 4

# Pseudocounts of (non-toxic, toxic) examples that keep the intercept finite.
PRIOR_EXAMPLES = (0.1, 0.01)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the toxicity classifier.

    At most ``max_examples`` labelled ids are sampled by hash. Spark reduces their texts to the
    ``max_features`` most informative features, and only distinct feature combinations reach the
    optimiser. ``fairness`` weights the counterfactual penalty; 0 gives a plain classifier.
    """

    max_examples: int = 50_000
    max_features: int = 2048
    fairness: float = 1.0
    identity_terms: Sequence[str] = IDENTITY_TERMS
    l1: float = 0.05
    l2: float = 0.2
    steps: int = 600


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model; the logit is the intercept plus the active features' weights."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self, text: str) -> float:
        active_features = self.weights.keys() & features(text)
        logit = self.intercept + math.fsum(
            self.weights[feature] for feature in active_features
        )
        return 0.5 + 0.5 * math.tanh(logit / 2)

    def score(self, text: Column) -> Column:
        """Apply ``probability`` to a text column, which must not contain nulls."""

        @F.arrow_udf("double")
        def toxicity(encoded_texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.probability(text) for text in _decode_texts(encoded_texts)],
                pa.float64(),
            )

        return toxicity(text.cast("binary"))

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        return cls(**json.loads(text))


def features(text: str) -> set[str]:
    """Extract case-folded words and their prefixes, marking prefixes with a trailing hyphen."""
    words = set(WORD_PATTERN.findall(text.casefold()))
    stems = {
        word[:length] for length in STEM_LENGTHS for word in words if len(word) > length
    }
    return words | {stem + "-" for stem in stems}


def generate_counterfactuals(
    text: str, substitutions: Mapping[str, Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield an (original, counterfactual) sentence pair for each identity term substitution."""
    for sentence in SENTENCE_PATTERN.findall(text.casefold()):
        words = WORD_PATTERN.findall(sentence)
        for term in substitutions.keys() & words:
            for replacement in substitutions[term]:
                yield sentence, " ".join(
                    replacement if word == term else word for word in words
                )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the classifier on labelled documents. ``labels`` must have ``doc_id`` and ``toxic``."""
    sampled_labels_df = checkpoint_to_table(
        labels.select(
            doc_id_column(labels).alias("doc_id"),
            labels["toxic"].try_cast("int").alias("toxic"),
        )
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    examples_df = select_text_columns(docs).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    examples_df = examples_df.select("toxic", F.col("text").cast("binary"))

    groups = [line.casefold().split() for line in config.identity_terms]
    substitutions = {
        term: sorted({*group, NEUTRAL_IDENTITY_TERM} - {term})
        for group in groups
        for term in group
    }
    priors = _select_features(examples_df, config.max_features) | dict.fromkeys(
        substitutions, 0.0
    )
    feature_rows = _build_feature_rows(examples_df, list(priors), substitutions)
    *weights, intercept = _minimize_loss(
        feature_rows, np.array(list(priors.values())), config
    ).tolist()
    feature_weights = zip(priors, weights, strict=True)
    return ToxicityModel(
        intercept,
        {feature: weight for feature, weight in feature_weights if weight > 0},
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row, without a shuffle."""
    return docs.select(
        doc_id_column(docs).alias("doc_id"),
        model.score(text_column(docs)).alias("score"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop rows that score at or above ``threshold``, preserving all columns."""
    return docs.filter(model.score(text_column(docs)) < threshold)


def _decode_texts(encoded_texts: pa.Array) -> Iterator[str]:
    return (value.as_py().decode(errors="replace") for value in encoded_texts)


def _select_features(examples_df: DataFrame, max_features: int) -> dict[str, float]:
    """Return the features most associated with toxicity by G-test, with their prior weights."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, SHARD_BYTES):
            counts_by_label = Counter(), Counter()
            for label, text in zip(
                batch["toxic"].to_pylist(), _decode_texts(batch["text"])
            ):
                counts_by_label[label].update(features(text))
            for label, feature_counts in enumerate(counts_by_label):
                counts = np.fromiter(feature_counts.values(), np.int64)
                names = pa.array(list(feature_counts), pa.string())
                yield pa.record_batch(
                    {"feature": names, "toxic": counts * label, "texts": counts}
                )

    n_toxic, n = examples_df.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    if not 0 < n_toxic < n:
        return {}
    counts_df = (
        examples_df.mapInArrow(count_features, "feature STRING, toxic LONG, texts LONG")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    )

    def compute_g_term(toxic_count: Column, total_count: Column) -> Column:
        cells = (
            (toxic_count, n_toxic / n),
            (total_count - toxic_count, 1 - n_toxic / n),
        )
        return sum(
            F.when(k > 0, 2 * k * F.log(k / (total_count * p))).otherwise(0)
            for k, p in cells
        )

    toxic_freq = F.col("toxic")
    doc_freq = F.col("texts")
    g_statistic = compute_g_term(toxic_freq, doc_freq) + compute_g_term(
        n_toxic - toxic_freq, n - doc_freq
    )
    significant_df = counts_df.filter(
        (toxic_freq * n > doc_freq * n_toxic) & (g_statistic >= MIN_G_STATISTIC)
    )
    smoothed_toxic = toxic_freq + 2 * n_toxic / n
    smoothed_benign = doc_freq - toxic_freq + 2 * (n - n_toxic) / n
    log_odds_ratio = F.log(smoothed_toxic / smoothed_benign * (n - n_toxic) / n_toxic)
    prior = F.greatest(
        log_odds_ratio - CAUTION * F.sqrt(1 / smoothed_toxic + 1 / smoothed_benign),
        F.lit(0.0),
    )
    return dict(
        significant_df.orderBy(g_statistic.desc(), "feature")
        .select("feature", prior)
        .head(max_features)
    )


def _build_feature_rows(
    examples_df: DataFrame,
    vocabulary: Sequence[str],
    substitutions: Mapping[str, Sequence[str]],
) -> pa.Table:
    """Return distinct sparse feature rows with their occurrence count ``n``.

    An example row holds its label and its feature indices in ``has``. A counterfactual pair has a
    null label, with the features the substitution adds in ``has`` and removes in ``lacks``.
    """
    feature_index = {feature: index for index, feature in enumerate(vocabulary)}
    indices_type = pa.list_(pa.int32())
    schema = pa.schema(
        {
            "toxic": pa.int32(),
            "has": indices_type,
            "lacks": indices_type,
            "n": pa.int64(),
        }
    )

    def to_indices(feature_set: set[str]) -> tuple[int, ...]:
        return tuple(
            sorted(
                feature_index[feature]
                for feature in feature_set
                if feature in feature_index
            )
        )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_counts = Counter()
            for label, text in zip(
                batch["toxic"].to_pylist(), _decode_texts(batch["text"])
            ):
                feature_set = features(text)
                row_counts[label, to_indices(feature_set), ()] += 1
                if not feature_set.isdisjoint(substitutions):
                    for pair in generate_counterfactuals(text, substitutions):
                        original, swapped = map(features, pair)
                        row_counts[
                            None,
                            to_indices(swapped - original),
                            to_indices(original - swapped),
                        ] += 1
            records = [
                dict(zip(schema.names, (*row, n))) for row, n in row_counts.items()
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    features_df = examples_df.mapInArrow(
        featurize, "toxic INT, has ARRAY<INT>, lacks ARRAY<INT>, n LONG"
    )
    group_keys = ("toxic", "has", "lacks")
    return (
        features_df.groupBy(*group_keys)
        .agg(F.sum("n").alias("n"))
        .orderBy(*group_keys)
        .toArrow()
    )


def _minimize_loss(
    rows: pa.Table, priors: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Minimise the regularised loss with projected Adam; return the weights, then the intercept."""
    added, removed = (rows[name].combine_chunks() for name in ("has", "lacks"))
    row_indices = np.concatenate(
        [part.value_parent_indices().to_numpy() for part in (added, removed)]
    )
    col_indices = np.concatenate(
        [part.flatten().to_numpy() for part in (added, removed)]
    )
    signs = np.where(np.arange(len(row_indices)) < len(added.flatten()), 1.0, -1.0)
    labels = rows["toxic"].fill_null(-1).to_numpy()
    counts = rows["n"].to_numpy()
    is_pair = labels < 0
    benign_prior, toxic_prior = PRIOR_EXAMPLES

    def sigmoid(logit: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(logit / 2)

    def compute_gradient(weights: np.ndarray, intercept: float) -> np.ndarray:
        weighted_sums = np.bincount(
            row_indices, signs * weights[col_indices], len(counts)
        )
        errors = sigmoid(weighted_sums + intercept) - labels
        row_grad = counts * np.where(
            is_pair, 2 * config.fairness * weighted_sums, errors
        )
        weight_grad = np.bincount(
            col_indices, signs * row_grad[row_indices], len(priors)
        )
        intercept_grad = (
            row_grad[~is_pair].sum()
            + (benign_prior + toxic_prior) * sigmoid(intercept)
            - toxic_prior
        )
        return np.append(
            weight_grad + config.l1 + config.l2 * (weights - priors), intercept_grad
        )

    odds = (counts[labels == 1].sum() + toxic_prior) / (
        counts[labels == 0].sum() + benign_prior
    )
    params = np.append(priors, math.log(odds))
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(config.steps):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        params -= (
            0.3
            * (1 - step / config.steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params
