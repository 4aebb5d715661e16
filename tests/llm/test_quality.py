"""Test co-training against held-out labels. The low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from soundshelf.llm import quality, quality_views
from soundshelf.llm.logistic import fit_calibration, fit_logistic, sigmoid
from soundshelf.llm.quality import QualityModel
from soundshelf.llm.queries import quality_scores
from soundshelf.runtime import create_small_df
from soundshelf.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words

LABEL_SCHEMA = "doc_id long, quality int"


def with_metadata(docs):
    null_string = F.lit(None).cast("string")
    return docs.withColumns(
        {"source": null_string, "lang": F.lit("en"), "n_chars": F.length("text")}
    )


def test_logistic_fit_recovers_weights_and_approximates_leave_one_out():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4000, 3))
    labels = (rng.random(4000) < sigmoid(features @ [2, -1, 0] + 0.5)).astype(float)
    model, _ = fit_logistic(features, labels, ridge=1.0)
    assert [*model.weights, model.bias] == approx([2, -1, 0, 0.5], abs=0.15)
    (slope,), bias = fit_calibration(3 * model.log_odds(features)[:, None] + 6, labels)
    assert (slope, bias) == approx((1 / 3, -2), abs=0.05)

    features, labels = features[:60], labels[:60]
    refits = (
        fit_logistic(np.delete(features, n, 0), np.delete(labels, n), 1.0)
        for n in range(60)
    )
    loo_logits = [refit.log_odds(row) for (refit, _), row in zip(refits, features)]
    assert fit_logistic(features, labels, 1.0)[1] == approx(loo_logits, abs=0.06)


def test_co_training_generalizes_both_views_beyond_labelled_data(spark):
    """Labelled negatives are symbol spam from one site. Other spam styles and sites are unlabelled."""
    rng = random.Random(0)
    styles = {
        "clean": lambda: generate_text(rng, rng.randrange(40, 90)),
        "symbols": lambda: generate_text(rng, 50).replace(" ", "### "),
        "numbers": lambda: " ".join(
            f"{w} {rng.randrange(999)}" for w in words(generate_text(rng, 30))
        ),
    }
    specs = [("library", "clean", 1)] * 300 + [("farm", "symbols", 0)] * 300
    unlabelled = [("library", "clean"), ("farm", "numbers"), ("new farm", "symbols")]
    specs += [(*spec, None) for spec in unlabelled] * 200 + [
        ("blog", "numbers", None)
    ] * 20
    rows = [(n, styles[style](), site) for n, (site, style, _) in enumerate(specs)]
    docs = create_small_df(spark, rows, "doc_id long, text string, source string")
    labels = create_small_df(
        spark, [(n, row[2]) for n, row in enumerate(specs)], LABEL_SCHEMA
    )

    def average_scores_by_source(model: QualityModel) -> dict:
        scored = docs.select("source", model.scores(docs).alias("s")).select(
            "source", "s.*"
        )
        return {
            site: scores
            for site, *scores in collect_rows(scored.groupBy("source").avg())
        }

    baseline = average_scores_by_source(
        QualityModel.fit(docs, labels, ["source"], rounds=0)
    )
    model = QualityModel.fit(docs, labels, ["source"])
    co_trained = average_scores_by_source(model)
    assert all(counts["text"] and counts["metadata"] for counts in model.taught)
    assert co_trained["blog"][0] < 0.1 < 0.5 < baseline["blog"][0]
    assert co_trained["new farm"][1] < 0.1 < 0.4 < baseline["new farm"][1]
    assert co_trained["blog"][2] < 0.5 and co_trained["library"][2] > 0.95


def reference_co_training(
    views: list[np.ndarray], labels: np.ndarray, rounds: int
) -> np.ndarray:
    """Score all rows, using every confident prediction as a pseudo-label. NaN means unlabelled."""
    is_labelled = ~np.isnan(labels)

    def train(view: int, pseudo_labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        targets = np.where(is_labelled, labels, pseudo_labels)
        train_mask = ~np.isnan(targets)
        model, loo_logits = fit_logistic(
            views[view][train_mask], targets[train_mask], ridge=[1.0, 4.0][view]
        )
        calibration = fit_calibration(
            loo_logits[is_labelled[train_mask], None], labels[is_labelled]
        )
        raw_logits = model.log_odds(views[view]), loo_logits[is_labelled[train_mask]]
        return tuple(calibration.log_odds(logits[:, None]) for logits in raw_logits)

    fits = [train(view, labels) for view in (0, 1)]
    for _ in range(rounds):
        probs = [sigmoid(logits) for logits, _ in fits]
        confident_labels = [
            np.where(np.abs(p - 0.5) >= 0.45, p.round(), np.nan) for p in probs
        ]
        fits = [train(0, confident_labels[1]), train(1, confident_labels[0])]
    all_logits, loo_logits = (np.column_stack(logits) for logits in zip(*fits))
    return sigmoid(
        fit_calibration(loo_logits, labels[is_labelled]).log_odds(all_logits)
    )


def test_scores_match_reference_co_training_and_use_both_views(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(docs, labels, pseudo_labels=10_000)
    buckets = quality_views.metadata_buckets(docs, quality.METADATA)
    scored = docs.select("doc_id", "text", buckets, model.scores(docs)["score"])
    _, texts, buckets, scores, y_true, _ = (
        scored.join(labels, "doc_id", "left").toArrow().columns
    )
    metadata_view = quality_views.metadata_features(
        buckets, quality_views.layout_features(texts)
    )
    views = [quality_views.text_features(texts), metadata_view]
    y_true = y_true.to_numpy()
    assert scores.to_numpy() == approx(
        reference_co_training(views, y_true, rounds=3), abs=1e-6
    )
    assert (
        np.abs(scores.to_numpy() - reference_co_training(views, y_true, rounds=0)).max()
        > 0.01
    )
    assert all(min(counts.values()) > 100 for counts in model.taught)
    assert (model.combined.weights > 0.1).all()


def test_text_and_layout_features_capture_different_signals():
    texts = pa.array(["ab cde\nf", "#1 $$$\nZ", "ab \n\t cde f", None, "x" * 5000])
    text = quality_views.text_features(texts)
    layout = quality_views.layout_features(texts)
    assert (layout[0] == layout[1]).all() and (text[0] != text[1]).any()
    assert (text[0] == text[2]).all() and (layout[0] != layout[2]).any()
    assert [np.flatnonzero(row[:12]).tolist() for row in layout[2:]] == [
        [0, 1, 2],
        [],
        [11],
    ]


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(docs, labels.filter("doc_id % 2 = 0"))
    scored = docs.select("doc_id", model.scores(docs)["score"]).join(labels, "doc_id")
    _, scores, y_true, _ = np.array(collect_rows(scored.filter("doc_id % 2 = 1"))).T
    assert (
        np.mean((scores >= 0.5) == y_true) >= 0.97
        and np.mean((scores - y_true) ** 2) < 0.03
    )
    assert np.mean(scores[y_true == 1] >= 0.5) >= 0.99


def test_fit_handles_edge_cases_and_respects_max_labelled(spark, monkeypatch):
    rng = random.Random(1)
    train_sizes = []
    original_fit = quality.fit_logistic
    monkeypatch.setattr(
        quality,
        "fit_logistic",
        lambda x, *a: train_sizes.append(len(x)) or original_fit(x, *a),
    )
    rows = make_edge_case_rows() + [
        (9000 + n, generate_text(rng, 40).upper().replace(" ", "!! "))
        for n in range(40)
    ]
    rows += [rows[-1], (None, generate_text(rng, 50))]
    labels = [
        (id_, int(id_ < 9000)) for id_, text in rows if id_ and len(words(text)) > 9
    ]
    labels += [labels[0], (9000, 1), (9001, None), (None, 0), (-777, 1), (9002, 7)]
    docs = with_metadata(documents(spark, rows))
    model = QualityModel.fit(
        docs, create_small_df(spark, labels, LABEL_SCHEMA), max_labelled=50, rounds=1
    )
    filtered = model.keep_good(docs)
    assert train_sizes[:2] == [50, 50] and filtered.columns == docs.columns
    texts = {text for (text,) in collect_rows(filtered.select("text"))}
    assert all(words(text) and "!!" not in text for text in texts)
    assert {
        text for _, text in rows if len(words(text)) > 30 and "!!" not in text
    } <= texts


@pytest.mark.parametrize(
    ("rows", "verdicts"), [([], []), ([(1, "a"), (2, "#"), (3, "")], [(1, 0)])]
)
def test_keeps_all_non_empty_texts_when_a_class_is_missing(spark, rows, verdicts):
    docs = with_metadata(documents(spark, rows))
    filtered = QualityModel.fit(
        docs, create_small_df(spark, verdicts, LABEL_SCHEMA)
    ).keep_good(docs)
    assert_same_rows(filtered.select("doc_id", "text"), rows[:2])


def test_every_sample_document_is_scored(spark, small_dir):
    scored = quality_scores(spark, small_dir)
    assert_same_rows(
        scored.filter("score BETWEEN 0 AND 1 AND kept = (score >= 0.5)").select(
            "doc_id"
        ),
        collect_rows(read_table(spark, small_dir, "documents").select("doc_id")),
    )
