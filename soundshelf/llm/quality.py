"""A document quality classifier, co-trained on two views (Blum and Mitchell, 1998).

One classifier uses only a document's text, and the other only its metadata and layout. Both are
first trained on the labelled documents. In each round, both score all unlabelled documents, and a
sample of each one's confident predictions becomes pseudo-labels for the other. Confidence is
calibrated on ground-truth labels, so an uninformative view produces no pseudo-labels. Finally, the
calibrated views are combined into one weighted score.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundshelf.llm.logistic import LinearModel, fit_calibration, fit_logistic, sigmoid
from soundshelf.llm.quality_views import (
    LAYOUT,
    LAYOUT_WIDTH,
    METADATA_WIDTH,
    TEXT_WIDTH,
    layout_features,
    metadata_buckets,
    metadata_features,
    text_features,
)
from soundshelf.llm.texts import Ragged, rows_to_binary
from soundshelf.runtime import materialize_with_count

METADATA = ("source", "lang", "n_chars", LAYOUT)
MAX_LABELLED = 20_000
ROUNDS = 3
PSEUDO_LABELS = 1_000
CONFIDENCE = 0.95
THRESHOLD = 0.5
VIEWS = ("text", "metadata")
_RIDGE = {"text": 1.0, "metadata": 4.0}


@dataclass(frozen=True)
class QualityModel:
    """Two calibrated classifiers and a model that combines their scores.

    Attributes:
        taught: Number of pseudo-labels each view produced for the other, per round.
    """

    metadata: Sequence[str]
    views: dict[str, LinearModel]
    combined: LinearModel
    taught: list[dict[str, int]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = METADATA,
        max_labelled: int = MAX_LABELLED,
        rounds: int = ROUNDS,
        pseudo_labels: int = PSEUDO_LABELS,
        confidence: float = CONFIDENCE,
    ) -> "QualityModel":
        """Co-train on the documents, some of which have a ``quality`` of 0 or 1 in ``labels``.

        Null labels, conflicting labels and labels with no matching document are ignored. Duplicate
        documents count once per occurrence. If either class has no labels, as with empty input,
        training is skipped and every non-blank text scores 0.5.

        Args:
            metadata: Columns of ``docs`` for the metadata view, optionally including ``LAYOUT``.
            max_labelled: Maximum labelled documents to train on. Larger sets are sampled by hash.
            pseudo_labels: Increase in each view's pseudo-label quota per round. They are resampled
                every round, in the labelled class proportions, so early errors can be corrected.
            confidence: Minimum calibrated probability required to assign a pseudo-label.
        """
        features_df, n_labelled = _described(docs, labels, metadata)
        fraction = F.lit(min(1.0, 2 * max_labelled / max(1, n_labelled)))
        labelled = _sample_rows(
            features_df.filter("label IS NOT NULL"), fraction, max_labelled
        )
        y_true = labelled["label"].to_numpy()
        if len(np.unique(y_true)) < 2:
            untrained = [
                LinearModel(np.zeros(width), 0.0)
                for width in (TEXT_WIDTH, METADATA_WIDTH, 2)
            ]
            return cls(metadata, dict(zip(VIEWS, untrained)), untrained[-1], [])

        fits = {view: _fit_view(view, labelled) for view in VIEWS}
        history = []
        for round_number in range(1, rounds + 1):
            quotas = round_number * pseudo_labels * np.bincount(y_true) / len(y_true)
            models = {view: model for view, (model, _) in fits.items()}
            pseudo_labelled = _select_pseudo_labelled(
                features_df.filter("label IS NULL"), models, confidence, quotas
            )
            history.append({view: len(pseudo_labelled[view]) for view in VIEWS})
            for teacher, student in zip(VIEWS, reversed(VIEWS)):
                if any(counts[teacher] for counts in history):
                    fits[student] = _fit_view(
                        student, labelled, pseudo_labelled[teacher]
                    )

        combined = fit_calibration(
            np.column_stack([fits[view][1] for view in VIEWS]), y_true
        )
        return cls(metadata, {view: fits[view][0] for view in VIEWS}, combined, history)

    def scores(self, docs: DataFrame) -> Column:
        """Return a struct column of ``text_score``, ``metadata_score`` and the combined ``score``.

        Each is the probability of good quality, computed from the full text. Null or blank text
        gets a ``score`` of 0. Null metadata is treated as its own category.
        """

        @F.arrow_udf(
            "struct<text_score: double, metadata_score: double, score: double>"
        )
        def score(texts: pa.Array, buckets: pa.Array) -> pa.Array:
            text_logits = self.views["text"].log_odds(text_features(texts))
            metadata_matrix = metadata_features(
                buckets, _compute_layout_features(texts, self.metadata)
            )
            metadata_logits = self.views["metadata"].log_odds(metadata_matrix)
            combined_logits = self.combined.log_odds(
                np.column_stack([text_logits, metadata_logits])
            )
            has_words = pc.match_substring_regex(texts, r"[^ \t-\r]").fill_null(False)
            scores = {
                "text_score": sigmoid(text_logits),
                "metadata_score": sigmoid(metadata_logits),
                "score": sigmoid(combined_logits)
                * has_words.to_numpy(zero_copy_only=False),
            }
            return pa.record_batch(scores).to_struct_array()

        return score(
            F.col("text").cast("string"), metadata_buckets(docs, self.metadata)
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving all columns."""
        return docs.filter(self.scores(docs)["score"] >= threshold)


def _described(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return a materialized table of both feature views and labels, and the labelled row count."""

    @F.arrow_udf("struct<text: binary, layout: binary>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = text_features(texts), _compute_layout_features(texts, metadata)
        return pa.StructArray.from_arrays(
            list(map(rows_to_binary, features)), ["text", "layout"]
        )

    mean_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("int")).alias("label")
    )
    valid_labels = mean_labels.filter("label IN (0, 1)").withColumn(
        "label", F.col("label").cast("int")
    )
    views_df = docs.select(
        "doc_id",
        extract_features(F.col("text").cast("string")).alias("own"),
        metadata_buckets(docs, metadata).alias("buckets"),
    ).select("doc_id", "own.text", F.struct("buckets", "own.layout").alias("metadata"))
    features_df = views_df.join(valid_labels, "doc_id", "left")
    return materialize_with_count(features_df, F.col("label").isNotNull().cast("long"))


def _compute_layout_features(texts: pa.Array, metadata: Sequence[str]) -> np.ndarray:
    if LAYOUT in metadata:
        return layout_features(texts)
    return np.zeros((len(texts), LAYOUT_WIDTH), np.float16)


def _build_view_features(view: str, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    def unpack_matrix(rows: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
        return Ragged.from_binary(rows, np.float16).values.reshape(-1, width)

    if view == "text":
        return unpack_matrix(column, TEXT_WIDTH)
    buckets, layout = column.flatten()
    return metadata_features(buckets, unpack_matrix(layout, LAYOUT_WIDTH))


def _sample_rows(rows: DataFrame, fraction: Column, most: int) -> pa.Table:
    """Sample rows by hash with probability ``fraction`` and collect up to ``most`` of them."""
    sample_key = F.try_divide(F.xxhash64("doc_id", "text") / 2.0**64 + 0.5, fraction)
    return rows.filter(sample_key <= 1).orderBy(sample_key).limit(most).toArrow()


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table | None = None
) -> tuple[LinearModel, np.ndarray]:
    """Fit a view's calibrated classifier and return it with held-out log odds for ``labelled``."""
    examples = [labelled] if pseudo_labelled is None else [labelled, pseudo_labelled]
    features = np.vstack([_build_view_features(view, rows[view]) for rows in examples])
    targets = np.concatenate([rows["label"].to_numpy() for rows in examples])
    model, held_out = fit_logistic(features, targets, _RIDGE[view])
    held_out = held_out[: len(labelled)]
    y_true = targets[: len(labelled)]
    (slope,), bias = fit_calibration(held_out[:, None], y_true)
    return (
        LinearModel(slope * model.weights, slope * model.bias + bias),
        slope * held_out + bias,
    )


def _select_pseudo_labelled(
    unlabelled: DataFrame,
    models: dict[str, LinearModel],
    confidence: float,
    quotas: np.ndarray,
) -> dict[str, pa.Table]:
    """Sample about ``quotas[label]`` high-confidence predictions for each view and label."""

    def predict_view(view: str) -> Column:
        @F.arrow_udf("double")
        def predict_proba(column: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(models[view].log_odds(_build_view_features(view, column)))
            )

        return F.struct(
            F.lit(view).alias("teacher"), predict_proba(view).alias("chance")
        )

    confident_df = (
        unlabelled.select(
            "doc_id", *VIEWS, F.inline(F.array(*map(predict_view, VIEWS)))
        )
        .filter(F.greatest("chance", 1 - F.col("chance")) >= confidence)
        .withColumn("label", F.round("chance").cast("int"))
    )
    fraction = F.lit(0.0)
    for teacher, label, count in (
        confident_df.groupBy("teacher", "label").count().collect()
    ):
        in_group = (F.col("teacher") == teacher) & (F.col("label") == label)
        fraction = F.when(in_group, float(quotas[label] / count)).otherwise(fraction)
    sample = _sample_rows(confident_df, fraction, round(len(VIEWS) * quotas.sum()))
    return {view: sample.filter(pc.field("teacher") == view) for view in VIEWS}
