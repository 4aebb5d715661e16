"""Score documents with an n-gram model smoothed by deleted interpolation.

A token's order-n probability interpolates its maximum-likelihood estimate with its order n - 1
probability, down to a uniform distribution over the vocabulary plus one unknown word (Jelinek and
Mercer, 1980). The interpolation weight depends on the order and on the context's *bucket*: the bit
length of its frequency. To fit the weights, a tenth of the training documents is held out from the
counts, and expectation-maximisation (EM) maximises their likelihood. Scoring then uses the counts
from all training documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundshelf.llm.ngram_counts import (
    BLOCK_BYTES,
    TokenCounts,
    NgramCounts,
    TrainingRole,
)

ORDER = 3
MAX_ORDER = 4
BUCKETS = 64
HOLDOUT_ONE_IN = 10
PSEUDOCOUNT = 0.1
# Trigrams cannot fill this many cells of held-out counts even in a corpus of 10 ** 14 tokens.
MAX_CELLS = 16_000_000
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class InterpolatedModel:
    """A corpus with its n-gram counts, and the interpolation weights by order and bucket."""

    ngrams: NgramCounts
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        is_train: Column,
        order: int = ORDER,
        block_bytes: int = BLOCK_BYTES,
    ) -> "InterpolatedModel":
        """Fit the model on the full text of the documents for which ``is_train`` is true.

        Null text is treated as empty, so it has only an end token. Duplicate rows are each counted,
        a null ``doc_id`` is preserved, and other columns are ignored. With no training documents,
        every token maps to the unknown word and all scores are 0. Empty input produces no scores.

        Args:
            order: Maximum n-gram length. Each order costs a shuffle of up to seven bytes per token.
        """
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}")
        doc_id = F.col("doc_id").cast("long")
        in_holdout = F.pmod(F.xxhash64(doc_id), F.lit(HOLDOUT_ONE_IN)) == 0
        role = (
            F.when(is_train & in_holdout, int(TrainingRole.DELETED))
            .when(is_train, int(TrainingRole.RETAINED))
            .otherwise(int(TrainingRole.UNSEEN))
        )
        rows = docs.select(doc_id, F.col("text").cast("string"), role.alias("role"))
        ngrams = NgramCounts.gather(rows, order, block_bytes)
        return cls(
            ngrams,
            fit_interpolation_weights(
                *_aggregate_held_out_cells(ngrams), 1 / (ngrams.n_words + 1)
            ),
        )

    def scores(self) -> DataFrame:
        """Return one row of scores per document passed to :meth:`fit`.

        ``score`` is the text's log10 probability, and ``base_score`` is the same under a unigram
        model with ``PSEUDOCOUNT`` added to every count. ``held_out`` marks documents not used for
        training. ``n_known`` is how many of the document's ``n_tokens`` occur in the training set,
        whose total token count is ``train_tokens``.
        """
        weights = self.weights
        n_words = self.ngrams.n_words
        n_training = self.ngrams.n_training_tokens

        def score_batch(docs: TokenCounts) -> pa.Table:
            def sum_per_document(values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(values, docs.offsets[:-1])

            contributions = _contributions_by_order(
                weights,
                _context_buckets(docs),
                _estimate_probabilities(docs),
                1 / (n_words + 1),
            )
            base_probs = (docs.counts[0] + PSEUDOCOUNT) / (
                n_training + PSEUDOCOUNT * (n_words + 1)
            )
            return pa.table(
                {
                    "doc_id": docs.doc_ids,
                    "held_out": np.full(
                        len(docs.doc_ids), docs.role == TrainingRole.UNSEEN
                    ),
                    "n_tokens": np.diff(docs.offsets),
                    "n_known": sum_per_document((docs.counts[0] > 0).astype(np.int64)),
                    "train_tokens": np.full(len(docs.doc_ids), n_training),
                    "base_score": sum_per_document(np.log10(base_probs)),
                    "score": sum_per_document(np.log10(contributions.sum(axis=0))),
                }
            )

        return self.ngrams.map_all(
            score_batch,
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )


def bucketize_frequencies(frequencies: np.ndarray) -> np.ndarray:
    """Bucket frequencies by bit length: 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, and so on."""
    return np.frexp(frequencies)[1]


def fit_interpolation_weights(
    buckets: np.ndarray, estimates: np.ndarray, token_counts: np.ndarray, uniform: float
) -> np.ndarray:
    """Fit the weights that maximise the likelihood of held-out tokens, using EM.

    Each bucket gets a pseudocount of one for its own order and one for the lower orders, so no
    fitted weight is 0 or 1. An unseen context has no estimate, so its weight is fixed at 0.

    Args:
        buckets, estimates: Context buckets and relative frequencies, indexed by order and token.
        token_counts: Number of tokens that each column represents.
    """
    weights = np.full((len(buckets), BUCKETS), 0.5)
    weights[:, 0] = 0
    for _ in range(_MAX_ITERATIONS):
        contributions = _contributions_by_order(weights, buckets, estimates, uniform)
        expected_counts = contributions * (token_counts / contributions.sum(axis=0))
        cumulative_counts = np.cumsum(expected_counts, axis=0)
        prev_weights = weights.copy()
        for n, bucket in enumerate(buckets, 1):
            order_mass, total_mass = (
                np.bincount(bucket, mass[n], BUCKETS)
                for mass in (expected_counts, cumulative_counts)
            )
            weights[n - 1, 1:] = ((order_mass + 1) / (total_mass + 2))[1:]
        if np.abs(weights - prev_weights).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights


def _context_buckets(docs: TokenCounts) -> np.ndarray:
    """Bucket the context frequencies by order and token.

    Unigrams share the empty context, whose bucket must not change when documents are held out.
    """
    buckets = bucketize_frequencies(docs.contexts)
    buckets[0] = buckets[0] > 0
    return buckets


def _estimate_probabilities(docs: TokenCounts) -> np.ndarray:
    return docs.counts / np.maximum(docs.contexts, 1)


def _contributions_by_order(
    weights: np.ndarray, buckets: np.ndarray, estimates: np.ndarray, uniform: float
) -> np.ndarray:
    """Return each order's contribution to each token's probability. Order 0 is the uniform term."""
    contributions = np.empty((len(weights) + 1, buckets.shape[1]))
    remaining_weight = 1.0
    for n in range(len(weights), 0, -1):
        weight = weights[n - 1].take(buckets[n - 1])
        contributions[n] = remaining_weight * weight * estimates[n - 1]
        remaining_weight = remaining_weight * (1 - weight)
    contributions[0] = remaining_weight * uniform
    return contributions


def _aggregate_held_out_cells(
    ngrams: NgramCounts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate held-out training tokens into cells, returning buckets, mean estimates and sizes.

    Tokens share a cell if all their counts and context frequencies fall in the same buckets. The
    number of cells therefore grows only with the logarithm of the corpus size, and the EM
    iterations need no further pass over the corpus.
    """
    order = ngrams.order
    shape = (BUCKETS,) * (2 * order)
    sum_cols = [f"estimate_{n}" for n in range(1, order + 1)]

    def aggregate_batch(docs: TokenCounts) -> pa.Table:
        buckets = (*_context_buckets(docs), *bucketize_frequencies(docs.counts))
        cells, cell_idx = np.unique(
            np.ravel_multi_index(buckets, shape), return_inverse=True
        )
        totals = {
            name: np.bincount(cell_idx, row)
            for name, row in zip(sum_cols, _estimate_probabilities(docs))
        }
        return pa.table({"cell": cells, "size": np.bincount(cell_idx)} | totals)

    schema = ", ".join(
        ["cell long, size long", *(f"{name} double" for name in sum_cols)]
    )
    aggregated = (
        ngrams.map_deleted(aggregate_batch, schema)
        .groupBy("cell")
        .sum("size", *sum_cols)
    )
    collected = aggregated.limit(MAX_CELLS + 1).toArrow().sort_by("cell")
    if len(collected) > MAX_CELLS:
        raise ValueError(
            f"more than {MAX_CELLS:,} cells of held-out counts; lower the order"
        )
    cells, sizes, *totals = (column.to_numpy() for column in collected.columns)
    return (
        np.array(np.unravel_index(cells, shape)[:order]),
        np.array(totals) / sizes,
        sizes,
    )
