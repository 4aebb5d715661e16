"""Test Merkle manifests against pure-Python reference trees. All documents are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from soundshelf.llm import merkle
from soundshelf.llm.merkle import Manifest, compute_root_from_proof, proof_digest
from soundshelf.runtime import create_small_df
from tests.compare import assert_same_rows, explain_plan, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
INTERNAL_COLUMNS = (
    "tree digest lo hi level size leaf path root key claimed before total".split()
)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[tuple]]]:
    """Return the root and each leaf's proof path of (left, right) sibling hashes per level."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for path, pos in zip(paths, positions):
            start = pos - pos % fan_out
            path.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fan_out]))
            )
        nodes = [
            digest(*nodes[pos : pos + fan_out]) for pos in range(0, len(nodes), fan_out)
        ]
        positions = [pos // fan_out for pos in positions]
    return nodes[0], paths


def reference_proofs(rows: list[tuple], fan_out: int = 2) -> list[tuple]:
    """Return (row, subroot, root, proof path) for each row."""
    langs = sorted(
        {row[2] for row in rows}, key=lambda x: (x is not None, (x or "").encode())
    )
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row)))
    lang_groups = [[row for row in rows if row[2] == lang] for lang in langs]
    trees = [
        reference_tree(list(map(leaf_of, group)), fan_out) for group in lang_groups
    ]
    root, subroot_paths = reference_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (row, subroot, root, path + subroot_path)
        for group, (subroot, paths), subroot_path in zip(
            lang_groups, trees, subroot_paths
        )
        for row, path in zip(group, paths)
    ]


def plain_fold(node_hash: str, path: list[tuple]) -> str:
    for left, right in path:
        node_hash = digest(left, node_hash, right)
    return node_hash


def corpus(lang_counts: dict) -> list[tuple]:
    rng = random.Random(1)
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    ids = rng.sample(range(-100, 10**6), len(langs))
    field_choices = ([None, "", "web"], [None, 0, -7], EDGE_CASE_TEXTS)
    samples = ([rng.choice(values) for values in field_choices] for _ in ids)
    return [
        (i, source, lang, n, text)
        for i, lang, (source, n, text) in zip(ids, langs, samples)
    ]


def table(spark, rows: list[tuple]):
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, *INTERNAL_COLUMNS], F.lit("extra")
    )
    return (
        create_small_df(spark, rows, SCHEMA).repartition(3).withColumns(extra_columns)
    )


def assert_proofs_match_reference(
    manifest: Manifest, rows: list[tuple], fan_out: int = 2
) -> None:
    actual = manifest.proofs().select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest("path"),
        compute_root_from_proof("leaf", "path"),
    )
    expected = [
        (row[0], leaf_of(row), subroot, root, digest(*map("".join, path)), root)
        for row, subroot, root, path in reference_proofs(rows, fan_out)
    ]
    assert_same_rows(actual, expected)


# Sizes near the one- and two-band boundaries. The last two names sort differently in UTF-16.
ROWS = corpus(
    {"en": 4097, "de": 64, "fr": 65, None: 3, "": 1, "Ｚ": 2, "\U0001f3bb": 5}
)
ROWS += [(7, "web", "es", 1, "same")] * 3 + [(7, "web", "es", 1, "other")]
ROWS += [(None, None, None, None, None), (None, "web", "es", 9, "long " * 200_000)]


@pytest.fixture(scope="module")
def manifest(spark) -> Manifest:
    return Manifest.build(table(spark, ROWS))


def test_proofs_match_reference_trees(manifest):
    assert_proofs_match_reference(manifest, ROWS)
    assert not any(
        name in explain_plan(manifest.proofs())
        for name in ("Python", "NestedLoop", "Arrow")
    )


def test_intervals_nest_and_cover_each_level(manifest):
    levels = {}
    for tree, level, lo, hi, _ in sorted(collect_rows(manifest.nodes())):
        levels.setdefault((tree, level), []).append((lo, hi))
    assert max(level for tree, level in levels if tree == "=en") == 13
    for (tree, level), intervals in levels.items():
        size = len(levels[tree, 0])
        assert intervals == [
            (lo, min(lo + 2**level, size)) for lo in range(0, size, 2**level)
        ]


def test_modified_and_unknown_rows_fail_verification(spark, manifest, monkeypatch):
    monkeypatch.setattr(merkle, "_COPIES_AT_ONCE", 2)
    paths = {}
    for row, _, _, path in reference_proofs(ROWS):
        paths.setdefault(row, []).append(path)
    cases = [((*row[:4], "forged"), paths[row][0]) for row in ROWS[:4200:300]]
    cases.append(((*ROWS[1][:2], "de", *ROWS[1][3:]), paths[ROWS[1]][0]))
    cases += [(row, path) for row in set(ROWS[-20:]) for path in paths[row]]
    cases.append((ROWS[-4], paths[ROWS[-4]][2]))
    unknown_row = (-999, "web", "en", 1, "new")
    result = manifest.verify(table(spark, [unknown_row, *(row for row, _ in cases)]))
    expected = [
        (
            row[0],
            digest(*map("".join, path)),
            plain_fold(leaf_of(row), path),
            row in paths,
        )
        for row, path in cases
    ]
    actual = result.select("doc_id", proof_digest("path"), "folded_root", "verified")
    assert_same_rows(actual, [*expected, (-999, None, None, False)])


def test_proofs_match_reference_with_larger_fan_out(spark):
    rows = corpus({"en": 100, "de": 27, "fr": 2, "es": 1})
    assert_proofs_match_reference(
        Manifest.build(table(spark, rows), fan_out=3), rows, 3
    )


def test_single_leaf_is_root(spark):
    rows = corpus({"en": 1})
    leaf = leaf_of(rows[0])
    result = Manifest.build(table(spark, rows)).verify(table(spark, rows))
    assert collect_rows(result) == [(rows[0][0], leaf, leaf, leaf, [], leaf, True)]


def test_empty_corpus_has_no_root(spark):
    empty = Manifest.build(table(spark, []))
    assert empty.root is None and empty.proofs().count() == 0
    assert collect_rows(empty.verify(table(spark, ROWS[:1])).select("verified")) == [
        (False,)
    ]
