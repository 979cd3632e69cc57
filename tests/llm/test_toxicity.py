"""Tests for the toxicity classifier chain on held-out documents. Insults and threats are synthetic words."""

from random import Random

import numpy as np
from pyspark.sql.functions import col

from beatbook.llm import toxicity
from beatbook.llm.linear import fit_logistic
from beatbook.llm.queries import read_documents
from beatbook.llm.toxicity import TrainingConfig, score_toxicity, train_chain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
)
from tests.support import make_df, rows

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = dict.fromkeys(["doc_id", *CATEGORIES], "bigint")


def make_labelled_corpus(num_docs):
    rng, texts, labels = Random(6), [], []
    for doc_id in range(num_docs):
        has_insult, has_threat = rng.random() < 0.15, rng.random() < 0.1
        words = generate_words(doc_id, rng.randint(30, 90), vocabulary=400)
        words += [f"Grumble{rng.randrange(6)}," for _ in range(3 * has_insult)]
        words += [f"SMITE{rng.randrange(6)}" for _ in range(3 * has_threat)]
        texts.append(" ".join(rng.sample(words, len(words))))
        labels.append(
            (doc_id, int(has_insult), int(has_threat), int(has_insult or has_threat))
        )
    return texts, labels


def test_predicts_categories_for_held_out_documents(spark):
    texts, labels = make_labelled_corpus(1200)
    docs_df = make_documents_df(spark, texts)
    chain = train_chain(
        docs_df,
        make_df(spark, labels[:800], LABEL_SCHEMA),
        CATEGORIES,
        TrainingConfig(max_examples=600),
    )
    predictions = collect_by_id(
        score_toxicity(docs_df, chain).select("doc_id", *CATEGORIES)
    )
    assert np.mean([tuple(predictions[row[0]]) == row for row in labels[800:]]) > 0.98
    assert (chain.models[2].dense_weights[:2] > 1).all()


def test_downstream_classifiers_train_on_out_of_fold_probabilities(spark, monkeypatch):
    fit_calls = []

    def fit_spy(sparse, dense, labels, *args):
        fit_calls.append((dense, labels))
        return fit_logistic(sparse, dense, labels, *args)

    monkeypatch.setattr(toxicity, "fit_logistic", fit_spy)
    random_labels = [Random(doc_id).randrange(2) for doc_id in range(300)]
    docs_df = make_documents_df(
        spark,
        [
            " ".join(generate_words(1000 + doc_id, 60, vocabulary=3000))
            for doc_id in range(300)
        ],
    )
    labels_df = make_df(
        spark,
        [(doc_id, label, label, None) for doc_id, label in enumerate(random_labels)],
        LABEL_SCHEMA,
    )
    chain = train_chain(
        docs_df, labels_df, CATEGORIES[:2], TrainingConfig(max_examples=250)
    )

    # The first classifier overfits the random labels, but the second gets out-of-fold scores no better than chance.
    assert (
        np.mean(
            [
                row.insult == random_labels[row.doc_id]
                for row in score_toxicity(docs_df, chain).collect()
            ]
        )
        > 0.85
    )
    out_of_fold_probs, y_true = fit_calls[-1]
    assert (
        out_of_fold_probs.shape == (250, 1)
        and np.mean((out_of_fold_probs[:, 0] > 0.5) == y_true) < 0.65
    )


def test_held_out_recall_and_false_positive_rate_on_sample_corpus(spark, sample_dir):
    larger_sample_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    docs_df = read_documents(spark, larger_sample_dir)
    labels_df = spark.read.parquet(f"{larger_sample_dir}/labels.parquet")
    is_held_out = col("doc_id") % 7 == 0
    scores_df = score_toxicity(
        docs_df,
        train_chain(docs_df, labels_df.filter(~is_held_out), ["quality", "toxic"]),
    )
    y_true, y_pred = np.array(
        rows(
            labels_df.filter(is_held_out)
            .join(scores_df, "doc_id")
            .select(labels_df.toxic, scores_df.toxic)
        )
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.01


def test_handles_edge_case_rows_and_missing_labels(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(1, 200_000))]
    docs_df = make_documents_df(spark, [*enumerate(texts), (3, "one"), (None, "one")])
    labels = [(n, 0, None, n % 2) for n in range(len(texts))] + [
        (0, 0, None, 1),
        (None, 1, 1, 1),
        (77, 1, 1, 1),
    ]
    chain = train_chain(docs_df, make_df(spark, labels, LABEL_SCHEMA), CATEGORIES)
    predictions = score_toxicity(docs_df, chain).collect()
    assert len(predictions) == len(texts) + 2
    for row in predictions:
        is_blank = row.doc_id in (0, 1, 2)
        assert (
            not row.insult
            and not row.threat
            and row.threat_score == (0 if is_blank else 0.5)
        )
        assert row.toxic_score == 0 if is_blank else 0 <= row.toxic_score <= 1


def test_empty_input_returns_no_scores(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        rows(
            score_toxicity(
                docs_df,
                train_chain(docs_df, make_df(spark, [], LABEL_SCHEMA), CATEGORIES),
            )
        )
        == []
    )
