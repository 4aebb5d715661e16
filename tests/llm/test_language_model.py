"""Test deleted interpolation against a dictionary-based reference model."""

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from soundshelf.llm import ngram_counts
from soundshelf.llm.language_model import (
    HOLDOUT_ONE_IN,
    ORDER,
    InterpolatedModel,
    fit_interpolation_weights,
)
from soundshelf.llm.queries import language_model_scores
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, words
from tests.tables import read_rows

END = None


class ReferenceModel:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.counts = Counter(
            g for text in texts for ngrams in self.grams(text) for g in ngrams
        )
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count
        self.uniform = 1 / (sum(len(ngram) == 1 for ngram in self.counts) + 1)

    def grams(self, text: str) -> list[list[tuple]]:
        tokens = ["<start of text>"] * self.order + words(text) + [END]
        ends = range(self.order + 1, len(tokens) + 1)
        return [
            [tuple(tokens[end - n - 1 : end]) for n in range(self.order)]
            for end in ends
        ]

    def evidence(self, ngram: tuple) -> tuple[int, float]:
        context_count = self.contexts[ngram[:-1]]
        bucket = context_count.bit_length() if len(ngram) > 1 else 1
        return bucket, self.counts[ngram] / max(context_count, 1)

    def score(self, text: str, weights: np.ndarray) -> float:
        total = 0.0
        for ngrams in self.grams(text):
            prob = self.uniform
            for row, (bucket, estimate) in zip(weights, map(self.evidence, ngrams)):
                prob += row[bucket] * (estimate - prob)
            total += log10(prob)
        return total

    def base(self, text: str) -> tuple:
        counts = [self.counts[ngrams[0]] for ngrams in self.grams(text)]
        n = self.contexts[()]
        score = sum(log10((count + 0.1) / (n + 0.1 / self.uniform)) for count in counts)
        return len(counts), sum(map(bool, counts)), n, score


def generate_markov_text(rng: random.Random) -> str:
    """Generate text in which most words are determined by the previous word."""
    word_ids = [rng.randrange(300)]
    for _ in range(rng.randrange(80)):
        follows_previous = rng.random() < 0.7
        word_ids.append(
            (3 * word_ids[-1] + 1) % 300
            if follows_previous
            else int(5000 ** rng.random())
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, order):
    rows = make_edge_case_rows()
    rows += [rows[-2], rows[-3], (None, "one two")]
    docs = documents(spark, rows)
    model = InterpolatedModel.fit(
        docs, F.pmod("doc_id", F.lit(4)) > 0, order, block_bytes=4000
    )
    reference = ReferenceModel([text for id_, text in rows if (id_ or 0) % 4], order)
    expected = [
        (
            id_,
            not (id_ or 0) % 4,
            *reference.base(text),
            reference.score(text, model.weights),
        )
        for id_, text in rows
    ]
    assert_same_rows(model.scores(), expected)


def test_relays_preserve_counts_and_limit_fan_out_and_fan_in(spark, monkeypatch):
    rng = random.Random(1)
    original_reply = ngram_counts._reply
    docs = documents(
        spark,
        make_edge_case_rows()
        + [(9000 + n, generate_markov_text(rng)) for n in range(600)],
    )

    def fit_model() -> InterpolatedModel:
        return InterpolatedModel.fit(
            docs, F.col("doc_id") % 4 != 0, order=2, block_bytes=4000
        )

    def checked_reply(requests):
        # At most five relays for each of three roles, even though every block has the end token.
        assert len(requests) <= 15
        return original_reply(requests)

    direct = fit_model()
    monkeypatch.setattr(ngram_counts, "_reply", checked_reply)
    monkeypatch.setattr(ngram_counts, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(ngram_counts, "shuffle_tasks", lambda spark: 14)
    monkeypatch.setattr(ngram_counts, "task_count", lambda *sizes: 4)
    relayed = fit_model()
    reply_counts = relayed.ngrams.replies.groupBy("block", "role", "n").count()
    assert (
        reply_counts.count() > 100 and reply_counts.agg(F.max("count")).first()[0] == 3
    )
    assert relayed.ngrams.n_words == direct.ngrams.n_words
    assert relayed.weights == approx(direct.weights)
    assert_same_rows(relayed.scores(), collect_rows(direct.scores()))


def test_weights_match_exact_em_and_beat_baseline_on_unseen_text(spark):
    rng = random.Random(0)
    texts = [generate_markov_text(rng) for _ in range(1200)]
    texts += [
        " ".join(rng.sample(text.split(), len(text.split()))) for text in texts[-100:]
    ]
    docs = documents(spark, list(enumerate(texts)))
    model = InterpolatedModel.fit(docs, F.col("doc_id") < 1100)

    holdout_df = spark.range(1100).filter(F.xxhash64("id") % HOLDOUT_ONE_IN == 0)
    holdout_ids = {id_ for (id_,) in collect_rows(holdout_df)}
    reference = ReferenceModel(
        [texts[n] for n in range(1100) if n not in holdout_ids], ORDER
    )
    tokens = [
        list(map(reference.evidence, ngrams))
        for n in holdout_ids
        for ngrams in reference.grams(texts[n])
    ]
    buckets, estimates = np.array(tokens).T
    exact_weights = fit_interpolation_weights(
        buckets.astype(int), estimates, np.ones(len(tokens)), reference.uniform
    )
    assert model.weights == approx(exact_weights, abs=0.01)

    *_, baseline, score = np.array(sorted(collect_rows(model.scores()))).T
    assert score[1100:1200].sum() > 0.75 * baseline[1100:1200].sum()
    assert (
        baseline[1200:] == approx(baseline[1100:1200])
        and score[1200:].sum() < baseline[1200:].sum()
    )


def test_em_recovers_true_weights():
    """The context determines 20% of the tokens in bucket 1 and 90% in bucket 2."""
    buckets = np.array([[1, 1, 2, 2]])
    estimates = np.array([[1.0, 0, 1, 0]])
    weights = fit_interpolation_weights(
        buckets, estimates, np.array([2e5, 8e5, 9e5, 1e5]), uniform=1e-9
    )
    assert weights[0, :4] == approx([0, 0.2, 0.9, 0.5], abs=1e-4)


def test_handles_empty_training_set_and_empty_corpus(spark):
    untrained = InterpolatedModel.fit(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    expected = [(1, True, 3, 0, 0, 0.0, 0.0), (2, True, 1, 0, 0, 0.0, 0.0)]
    assert_same_rows(untrained.scores(), expected)
    assert (
        InterpolatedModel.fit(documents(spark, []), F.lit(True)).scores().collect()
        == []
    )


def test_language_model_scores_on_sample_documents(spark, medium_dir):
    docs = {doc["doc_id"]: doc["text"] for doc in read_rows(medium_dir, "documents")}
    holdout_ids = {id_ for id_ in docs if zlib.crc32(str(id_).encode()) % 10 == 0}
    reference = ReferenceModel(
        [text for id_, text in docs.items() if id_ not in holdout_ids], 1
    )
    actual = collect_rows(language_model_scores(spark, medium_dir))
    expected = [
        (id_, id_ in holdout_ids, *reference.base(text)) for id_, text in docs.items()
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert sum(row[-1] - row[-2] for row in actual if row[1]) > 0
