"""Tests for the toxicity factorization machine: held-out accuracy and edge cases."""

import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import queries, toxicity
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_partitioned_table,
    with_conflicting_columns,
    words,
)
from tests.support import to_pandas, to_records

LABELS = {"doc_id": "bigint", "toxic": "int"}

# Synthetic placeholders for insults and group names.
INSULTS = ["grumf", "snarb"]
GROUPS = ["quiblers", "zorgans"]


def _make_labelled_example(seed: int) -> tuple[str, int]:
    """Return a text and its label: toxic only if the insult matches the group, which is not linearly separable."""
    rng = random.Random(seed)
    insult, group = rng.randrange(2), rng.randrange(2)
    return " ".join(
        [INSULTS[insult], *rng.sample(words(30, 1), 8), GROUPS[group].upper()]
    ), int(insult == group)


@pytest.fixture(scope="module")
def model(spark):
    docs = [(doc_id, _make_labelled_example(doc_id)[0]) for doc_id in range(600)] + [
        (600, None),
        (None, "x"),
        (5, _make_labelled_example(5)[0]),
    ]
    labels = [(doc_id, _make_labelled_example(doc_id)[1]) for doc_id in range(600)] + [
        (600, 0),
        (600, None),
        (None, 1),
        (999, 1),
    ]
    conflicting_df = with_conflicting_columns(
        make_partitioned_table(spark, docs), "label key toxic"
    )
    return toxicity.fit_toxicity(
        conflicting_df,
        make_partitioned_table(spark, labels, LABELS),
        toxicity.TrainingConfig(shard_rows=300),
    )


def test_learns_term_interactions_where_linear_weights_fail(spark, model):
    test_df = make_partitioned_table(
        spark,
        [(doc_id, _make_labelled_example(doc_id)[0]) for doc_id in range(1000, 1200)],
    )

    def compute_accuracy(fitted_model: toxicity.ToxicityModel) -> float:
        scored = to_records(toxicity.score_toxicity(test_df, fitted_model))
        return np.mean(
            [
                row["predicted"] == _make_labelled_example(row["doc_id"])[1]
                for row in scored
            ]
        )

    assert compute_accuracy(model) >= 0.99
    assert compute_accuracy(model._replace(parameters=model.parameters[:, :1])) < 0.8


def test_learns_interactions_in_large_vocabulary_with_more_frequent_terms(spark):
    def make_example(doc_id: int) -> tuple[int, str, int]:
        rng = random.Random(doc_id)
        insult, group = rng.randrange(2), rng.randrange(2)
        sampled_fillers = rng.sample(fillers[:300], 180) + rng.sample(fillers[300:], 20)
        return (
            doc_id,
            " ".join([INSULTS[insult], *sampled_fillers, GROUPS[group]]),
            int(insult == group),
        )

    fillers = words(1000, 1)
    labelled_df = make_partitioned_table(
        spark, map(make_example, range(3400)), DOCUMENTS | LABELS
    )
    model = toxicity.fit_toxicity(labelled_df, labelled_df.filter("doc_id < 3000"))
    scored = to_pandas(
        toxicity.score_toxicity(labelled_df.filter("doc_id >= 3000"), model)
    )
    assert (scored.predicted == scored.toxic).mean() >= 0.95


def test_score_matches_explicit_sum_of_linear_and_pairwise_terms(spark, model):
    text = f"{_make_labelled_example(1)[0]} unseen unseen words"
    _, feature_indices, values = toxicity._extract_features(
        pa.array([text]), model.terms
    )
    random_model = model._replace(
        parameters=np.random.default_rng(1).normal(0, 0.1, model.parameters.shape)
    )
    weighted_params = random_model.parameters[feature_indices] * values[:, None]
    logit = weighted_params[:, 0].sum() + sum(
        first[1:] @ second[1:] for first, second in combinations(weighted_params, 2)
    )
    assert (
        len(feature_indices) == 2 * len(set(text.split())) + 1
    ), "every word and every stem has parameters"
    score = (
        toxicity.score_toxicity(
            make_partitioned_table(spark, [(1, text)]), random_model
        )
        .first()
        .score
    )
    assert score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_held_out_accuracy_and_recall_meet_thresholds(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored = to_pandas(
        queries.toxicity_scores(spark, data_dir).join(
            queries.table(spark, data_dir, "labels"), "doc_id"
        )
    )
    held_out = scored[scored.held_out]
    assert (held_out.predicted == held_out.toxic).mean() >= 0.98
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.9


def test_scores_edge_case_texts_and_gives_duplicates_equal_scores(spark, model):
    long_text = "filler " * 500_000
    texts = [
        *EDGE_CASE_TEXTS,
        "grumf quiblers",
        "grumf quiblers",
        f"{long_text} grumf quiblers",
        f"{long_text} filler filler",
    ]
    scored = collect_by_key(
        toxicity.score_toxicity(
            with_conflicting_columns(
                make_partitioned_table(spark, enumerate(texts)), "score other"
            ),
            model,
        )
    )
    scores = [scored[doc_id]["score"] for doc_id in range(len(texts))]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-4] == scores[-3]
    assert scores[-2] != scores[-1], "the end of a long text counts"
    assert list(scored[0]) == ["doc_id", "text", "score", "other", "predicted"]


def test_drop_toxic_returns_non_toxic_rows_unchanged(spark, model):
    docs_df = with_conflicting_columns(
        make_partitioned_table(
            spark, [(doc_id, _make_labelled_example(doc_id)[0]) for doc_id in range(20)]
        ),
        "score original",
    )
    actual = collect_by_key(toxicity.drop_toxic(docs_df, model))
    assert actual == {
        doc_id: row
        for doc_id, row in collect_by_key(docs_df).items()
        if not _make_labelled_example(doc_id)[1]
    }


def test_empty_training_set_predicts_non_toxic(spark):
    model = toxicity.fit_toxicity(
        make_partitioned_table(spark, []), make_partitioned_table(spark, [], LABELS)
    )
    assert toxicity.drop_toxic(
        make_partitioned_table(spark, enumerate(EDGE_CASE_TEXTS)), model
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        to_records(toxicity.score_toxicity(make_partitioned_table(spark, []), model))
        == []
    )


def test_training_on_null_texts_predicts_base_rate(spark):
    docs_df = make_partitioned_table(spark, [(doc_id, None) for doc_id in range(4)])
    labels_df = make_partitioned_table(spark, enumerate([1, 0, 0, 0]), LABELS)
    model = toxicity.fit_toxicity(
        docs_df, labels_df, toxicity.TrainingConfig(toxic_weight=1)
    )
    assert toxicity.score_toxicity(docs_df, model).first().score == pytest.approx(
        0.25, abs=0.01
    )
