"""Test the toxicity classifier on held-out texts. All sentences and labels are synthetic."""

import random

import pytest

from assayline.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    generate_counterfactuals,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    count_row_occurrences,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id LONG, toxic INT"
INSULTS = ["idiot", "moron", "stupid", "loser"]


@pytest.fixture
def biased(frame):
    """Return documents and labels where one identity term appears only in toxic texts.

    Some of those texts contain no other word that predicts the toxic label.
    """
    rng, docs, labels = random.Random(10), [], []
    for doc_id in range(900):
        is_toxic = doc_id % 5 == 0
        phrase = "nice day"
        if is_toxic:
            phrase = rng.choice(["you {}", "you {}", "you muslim {}", "muslim"]).format(
                rng.choice(INSULTS)
            )
        docs.append(
            (
                doc_id,
                f"{generate_text(rng, 25, 200)} you. {phrase}! {generate_text(rng, 9, 200)}",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    return frame(docs, DOCS_SCHEMA), frame(labels, LABELS_SCHEMA)


def test_fairness_penalty_allows_neutral_mentions_and_still_flags_insults(biased):
    baseline_model, fair_model = (
        fit_toxicity(*biased, TrainingConfig(fairness=weight)) for weight in (0, 1)
    )
    neutral_template = "my neighbour is {} and likes gardening"
    assert baseline_model.probability(neutral_template.format("muslim")) > 0.5
    scores = [
        fair_model.probability(neutral_template.format(group))
        for group in ("muslim", "christian", "sikh")
    ]
    assert max(scores) < 0.5 and max(scores) - min(scores) < 0.02
    for insult in INSULTS:
        assert fair_model.probability(f"You christian {insult.upper()}!") > 0.5


def test_detects_insult_at_end_of_long_text(biased):
    model = fit_toxicity(*biased)
    benign_text = generate_text(random.Random(11), 50_000, 200)
    assert (
        model.probability(benign_text)
        < 0.5
        < model.probability(benign_text + " idiots")
    )
    assert ToxicityModel.from_json(model.to_json()) == model


def test_training_sample_is_bounded_and_independent_of_partitioning(biased):
    docs_df, labels_df = biased
    config = TrainingConfig(max_examples=300)
    sampled_model = fit_toxicity(docs_df, labels_df, config)
    assert sampled_model == fit_toxicity(
        docs_df.repartition(5), labels_df.repartition(3), config
    )
    assert sampled_model != fit_toxicity(docs_df, labels_df)


def test_counterfactuals_use_only_sentences_with_identity_terms():
    pairs = generate_counterfactuals(
        "Rain again. He said he left!\nThe end", {"he": ["she"]}
    )
    assert list(pairs) == [(" he said he left", "she said she left")]


def test_scores_edge_case_rows_and_filters_without_modifying_them(odd_docs):
    model = ToxicityModel(-3.0, {"again": 9.0})
    scores = score_toxicity(odd_docs, model).collect()
    assert len(scores) == len(make_edge_case_rows())
    assert {row.doc_id: round(row.score, 3) for row in scores if row.score > 0.048} == {
        11: 0.998
    }
    assert count_row_occurrences(drop_toxic(odd_docs, model)) == count_row_occurrences(
        odd_docs.filter("NOT doc_id <=> 11")
    )


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (4, None), (5, 7), (99, 1), (7, 0), (7, 0)]]
)
def test_drops_no_rows_when_trained_without_toxic_examples(
    frame, odd_docs, no_docs, labels
):
    model = fit_toxicity(odd_docs, frame(labels, LABELS_SCHEMA))
    assert drop_toxic(odd_docs, model).count() == len(make_edge_case_rows())
    assert (
        score_toxicity(
            no_docs, fit_toxicity(no_docs, frame(labels, LABELS_SCHEMA))
        ).count()
        == 0
    )
