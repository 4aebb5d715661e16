"""Test the corpus pipeline on a synthetic corpus that exercises every stage."""

import random
from hashlib import sha1
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from soundshelf.llm.queries import PACKING_TOKENIZER
from soundshelf.runtime import get_checkpoint_dir
from soundshelf.sources.tables import read_table
from tests.compare import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    unpack_token_ids,
    generate_text,
    tokenizer_file,
)

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
DOCUMENT_SCHEMA |= {"n_chars": pa.int64()} | dict.fromkeys(
    CONFLICTING_COLUMNS, pa.string()
)
LABEL_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}

_RNG = random.Random(0)
CLEAN_DOCS = {n: generate_text(_RNG, _RNG.randrange(150, 400)) for n in range(40)} | {
    40: generate_text(_RNG, 20_000)
}
LOW_QUALITY_DOCS = {
    100 + n: generate_text(_RNG, 80).replace(" ", "$$$ ") for n in range(20)
}
# Synthetic token, not a real credential.
FAKE_TOKEN = sha1(b"made up").hexdigest()
INJECTED_DOCS = {
    200: CLEAN_DOCS[1].capitalize(),
    201: replace_random_words(_RNG, CLEAN_DOCS[2], 1),
    # The email address is synthetic.
    202: f"{generate_text(_RNG, 200)} ann@example.org {generate_text(_RNG, 50)} token = '{FAKE_TOKEN}'",
    203: None,
    204: "",
}


def write_corpus(output_dir, rows: list[tuple]) -> str:
    docs = [
        {"doc_id": n, "text": text, "n_chars": text and len(text) or 0}
        for n, text in rows
    ]
    labels = [
        {"doc_id": n, "quality": int(n < 100)}
        for n, _ in rows
        if n and n < 200 and n % 4
    ]
    for name, records, schema in (
        ("documents", docs, DOCUMENT_SCHEMA),
        ("labels", labels, LABEL_SCHEMA),
    ):
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    rows = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        (3, CLEAN_DOCS[3]),
        (None, CLEAN_DOCS[4]),
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, out):
    existing_paths = set(Path(get_checkpoint_dir(spark)).glob("*/pieces-*"))
    packed = corpus_pipeline.run(spark, corpus_dir, output_dir=out)
    assert set(Path(get_checkpoint_dir(spark)).glob("*/pieces-*")) == existing_paths
    stage_outputs = {
        name: spark.read.parquet(f"{out}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    ids = {
        name: sorted(row[0] or 0 for row in collect_rows(df))
        for name, df in stage_outputs.items()
    }
    assert all(df.columns == list(DOCUMENT_SCHEMA) for df in stage_outputs.values())
    assert ids["quality"] == sorted([0, 3, *CLEAN_DOCS, 200, 201, 202])
    assert ids["exact_dedup"] == sorted({*CLEAN_DOCS, 200, 201, 202} - {1})
    assert ids["near_dedup"] == ids["pii"] == sorted({*CLEAN_DOCS, 200, 202} - {1})

    expected = {
        n: (CLEAN_DOCS | INJECTED_DOCS)[n].replace("ann@example.org", "[EMAIL]")
        for n in ids["pii"]
    }
    expected[202] = expected[202].replace(FAKE_TOKEN, "[SECRET]")
    masked = collect_rows(stage_outputs["pii"].select("doc_id", "text", "n_chars"))
    assert sorted(masked) == [(n, text, len(text)) for n, text in expected.items()]
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    tokens_by_doc = {}
    for doc_id, _, piece in sorted(
        collect_rows(packed.select("doc_id", "piece", "ids"))
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(unpack_token_ids(piece))
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    ("name", "n_rows", "n_without_text"),
    [("exact_dedup", 64, 1), ("near_dedup", 66, 2), ("pii", 68, 2)],
)
def test_downstream_stages_handle_raw_input(
    spark, corpus_dir, name, n_rows, n_without_text
):
    docs = read_table(spark, corpus_dir, "documents")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    texts = [text for (text,) in collect_rows(result.select("text"))]
    assert result.dtypes == docs.dtypes
    assert (len(texts), sum(not text for text in texts)) == (n_rows, n_without_text)


def test_null_and_empty_texts_are_packed_as_eos_token(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    packed = corpus_pipeline.pack_sequences(spark, docs, corpus_dir).filter(
        "doc_id >= 203"
    )
    assert [unpack_token_ids(ids) for (ids,) in collect_rows(packed.select("ids"))] == [
        [2],
        [2],
    ]


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
