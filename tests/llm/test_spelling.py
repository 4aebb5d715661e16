"""Test spelling variant detection against a brute-force edit search. All words are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from soundshelf.llm import spelling
from soundshelf.llm.spelling import extract_words, find_spelling_variants, count_words
from soundshelf.llm.variable_grams import GramDictionary, _gram_hashes, to_code_points
from soundshelf.runtime import create_small_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents

SYLLABLES = "th he in er an re on at en nd ti es".split()


def reference_neighbours(words) -> dict[str, set]:
    neighbours = {word: set() for word in words}
    alphabet = set("".join(words))
    for word in words:
        for pos, letter in product(range(len(word)), ["", *alphabet]):
            candidate = word[:pos] + letter + word[pos + 1 :]
            if candidate != word and candidate in neighbours:
                neighbours[word].add(candidate)
                neighbours[candidate].add(word)
    return neighbours


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    neighbours = reference_neighbours(counts)
    forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    ]


def vocabulary(size: int) -> dict[str, int]:
    rng = random.Random(size)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([4, 4, 5]))) for _ in range(size)
    ]
    for word in words[: size // 2]:
        pos = rng.randrange(len(word))
        words.append(
            word[:pos] + rng.choice(["", "é", "x", word[pos] * 2]) + word[pos + 1 :]
        )
    return {word: int(10 ** rng.randrange(5)) for word in words}


def table(spark, rows):
    counts_df = create_small_df(spark, rows, "word string, n long").repartition(3)
    return counts_df.withColumns(
        dict.fromkeys(["form", "root", "list", "best"], F.lit("extra"))
    )


def sorted_postings(words: list[str], dictionary: GramDictionary) -> pa.Table:
    postings = spelling.build_postings(
        pa.table({"word": words, "n": [1] * len(words)}), dictionary
    )
    return postings.sort_by([("list", "ascending"), ("shorter", "ascending")])


def extract_ngrams(word: str, dictionary: GramDictionary) -> list[str]:
    grams = dictionary.decompose(to_code_points(pa.array([word])))
    pad = dictionary.longest
    padded = "^" * pad + word + "$" * pad
    return [
        padded[start + pad : end + pad] for start, end in zip(grams.start, grams.end)
    ]


@pytest.mark.parametrize("pruning", [{}, {"rare": 0}, {"rare": 10, "max_grams": 300}])
def test_dense_vocabulary_matches_reference_regardless_of_pruning(spark, pruning):
    counts = vocabulary(6000)
    words_df = table(spark, counts.items())
    actual_df = find_spelling_variants(
        words_df, dictionary=GramDictionary.fit(words_df, **pruning)
    )
    assert_same_rows(actual_df, reference_variants(counts))


@settings(deadline=None, max_examples=300)
@given(
    st.sets(st.text("abé", min_size=1, max_size=6), min_size=1, max_size=40),
    st.sampled_from(["", "ab" * 14, "a" * 61]),
    st.sampled_from([(1, 1), (1, 3), (2, 5), (3, 3)]),
    st.floats(0, 1),
)
def test_counts_each_pair_once_for_any_dictionary(
    stems, filler, gram_sizes, frequent_fraction
):
    words = sorted({stem[:2] + filler + stem[2:] for stem in stems})
    grams = np.unique(_gram_hashes(to_code_points(pa.array(words)), gram_sizes[1])[2])
    dictionary = GramDictionary(
        grams[: round(frequent_fraction * len(grams))], *gram_sizes
    )
    actual = Counter()
    postings = sorted_postings(words, dictionary)
    for word, n_neighbours, *_ in collect_rows(
        spelling._aggregate_neighbours(postings)
    ):
        actual[word] += n_neighbours
    assert actual == {
        word: len(matches)
        for word, matches in reference_neighbours(words).items()
        if matches
    }


def test_frequent_substrings_yield_longer_ngrams_and_higher_bounds(spark):
    words_df = table(spark, [(f"{a}{b}tion", 1) for a, b in product("bcdf", "aeuy")])
    dictionary = GramDictionary.fit(words_df, rare=4, longest=4)
    assert extract_ngrams("qztion", dictionary) == [
        "^q",
        "qz",
        "zt",
        "tion",
        "ion$",
        "on$$",
        "n$$$",
    ]
    code_points = to_code_points(pa.array(["qztion", "qzxwvk"]))
    assert dictionary.decompose(code_points).most_affected(
        code_points.sizes
    ).tolist() == [4, 2]


def test_posting_lists_stay_short_and_bounds_prune_candidates_under_prefix_skew(spark):
    suffixes = map("".join, product("abcdefghi", repeat=4))
    words = [*vocabulary(8000), *(f"international{suffix}" for suffix in suffixes)]
    postings = sorted_postings(
        words, GramDictionary.fit(table(spark, [(w, 1) for w in words]))
    )
    sizes = np.unique(postings["list"].to_numpy(), return_counts=True)[1]
    assert sizes.max() <= 128 and len(postings) < 20 * len(words)
    unbounded = postings.set_column(4, "bound", pa.array(np.full(len(postings), 64)))
    n_bounded, n_unbounded = (
        sum(len(a) for a, _ in spelling.candidates(t)) for t in (postings, unbounded)
    )
    assert n_bounded < 0.8 * n_unbounded and n_bounded < 40 * len(words)


@pytest.mark.parametrize(("head", "tail"), [(64, 60), (0, 200), (700, 597), (1300, 0)])
def test_splits_oversized_posting_lists_for_long_shared_affixes(
    spark, monkeypatch, head, tail
):
    rng = random.Random(head)
    original_split = spelling.split_crowded
    max_list_sizes = []

    def split_spy(postings_df):
        max_list_sizes.append(
            postings_df.groupBy("list").count().agg(F.max("count")).first()[0]
        )
        return original_split(postings_df)

    def expand_affixes(value):
        return value.translate(affixes) if isinstance(value, str) else value

    monkeypatch.setattr(spelling, "split_crowded", split_spy)
    affixes = str.maketrans({"x": "x" * head, "y": "y" * tail})
    stems = ("".join(stem) for size in (3, 4) for stem in product("abcde", repeat=size))
    counts = {f"x{stem}{'y' * bool(tail)}": 10 ** rng.randrange(4) for stem in stems}
    words_df = table(spark, [(expand_affixes(word), n) for word, n in counts.items()])
    actual_df = find_spelling_variants(
        words_df, dictionary=GramDictionary.fit(words_df, rare=0)
    )
    assert_same_rows(
        actual_df,
        [tuple(map(expand_affixes, row)) for row in reference_variants(counts)],
    )
    assert max_list_sizes[0] >= 5**4 and max_list_sizes[-1] <= spelling.CROWD


def test_handles_variant_chains_ties_and_edge_case_rows(spark):
    chain = {"a" * n + "chained": 10**n for n in range(7)}
    ties = {"tie\U0001f3bb": 50, "tieＺ": 50, "tie": 5, "tiex": 6, "z": 1}
    rows = [
        *chain.items(),
        *ties.items(),
        (None, 9),
        ("", 9),
        ("tiex", None),
        *[("z", 0)] * 3,
    ]
    actual = collect_rows(find_spelling_variants(table(spark, rows)))
    assert_same_rows(actual, reference_variants(chain | ties))
    assert ("chained", "achained", "aaaaaachained", 1, 1, 10) in actual
    assert ("tie", "tieＺ", "tieＺ", 5, 3, 50) in actual


def test_handles_very_long_words(spark):
    word = "ab" * 100_000
    rows = [
        (word, 100),
        (word[:777] + word[778:], 2),
        (word[:-1] + "c", 50),
        ("cc" + word[2:], 2),
    ]
    actual_df = find_spelling_variants(table(spark, rows)).select(
        "n", "n_near", F.length("root"), "form_n"
    )
    size = len(word)
    expected = [
        (100, 2, size, None),
        (2, 1, size, 100),
        (50, 1, size, None),
        (2, 0, size, None),
    ]
    assert_same_rows(actual_df, expected)


def test_extract_words_splits_on_non_letters_and_lowercases_only_ascii(spark):
    text = "ÉCLAIRS,éclairs Spelling9spelling spellingĀ short short unrepeated"
    docs_df = documents(spark, [(1, text), (2, None), (3, ""), (None, "Éclairs")])
    assert_same_rows(
        count_words(extract_words(docs_df)), [("Éclairs", 2), ("spelling", 3)]
    )


def test_empty_corpus_returns_no_variants(spark):
    actual_df = find_spelling_variants(count_words(extract_words(documents(spark, []))))
    assert actual_df.count() == 0 and actual_df.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]
