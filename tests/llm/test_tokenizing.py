"""Test that per-word encoding produces the same token ids as full-text encoding."""

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from soundshelf.llm.tokenizing import Encoder, TokenizerSpec, tokenizer_path
from tests.llm.corpus import make_edge_case_rows, tokenizer_file

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [*"abSéÉµªß1.,'!-?( \n\t\r\u00a0\u2003\u0085\u0301\u0338à\uffff"]
FRAGMENTS += ["'s", "the", "<|endoftext|>"]


@cache
def both(path: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(TokenizerSpec.from_file(path), most_words=300), Tokenizer.from_file(
        path
    )


def assert_encoding_parity(path: str, texts: list) -> None:
    encoder, tokenizer = both(path)
    values, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids.tolist() for ids in np.split(values, offsets)[1:-1]]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_texts_match_reference_across_cache_evictions(name):
    assert TokenizerSpec.from_file(tokenizer_file(name)).cuts is not None
    texts = [text for _, text in make_edge_case_rows()]
    for batch in (texts, [], [None], texts[::-1], *([text] for text in texts)):
        assert_encoding_parity(tokenizer_file(name), batch)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4)
)
def test_word_splitting_preserves_token_ids(name, texts):
    assert_encoding_parity(tokenizer_file(name), texts)


def test_unknown_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(
        TokenizerSpec.from_file(tokenizer_file(TOKENIZER_FILES[1])).definition
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "other.json"
    path.write_text(json.dumps(config))
    assert TokenizerSpec.from_file(str(path)).cuts is None
    assert_encoding_parity(str(path), [text for _, text in make_edge_case_rows()])


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokenizer_path("any.json")
