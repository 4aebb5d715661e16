"""Tokenize a corpus with the tokenizers library, encoding each distinct word once per task.

Most tokenizers never merge across certain boundaries, such as between a word and the next space.
Texts are split at those boundaries, each distinct word is encoded and cached, and the token ids are
concatenated. The result is identical to encoding whole texts, which is the fallback for tokenizers
with no known safe boundaries.
"""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from soundshelf.llm.texts import Ragged, is_space, sizes_to_offsets, slices_by_size
from soundshelf.runtime import coalesce_by_size

TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger tasks get a higher hit rate from the word cache.
BYTES_PER_TASK = 128 * 2**20
MAX_CACHED_WORDS = 1_500_000
_TEXT_BYTES_PER_BATCH = 8 * 2**20
_BYTES_PER_CALL = 2**18
_WORDS_PER_INPUT = 128
_SEPARATOR = "\uffff"
_PUNCTUATION = '!"#$%&()*+,-./:;?'
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))

# The second-to-last UTF-8 bytes of non-ASCII whitespace and of the metaspace marker (U+2581).
_NEAR_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x96, 0x9A, 0xA0, 0xC2])
# Tokenizer steps that depend only on a single word and its leading whitespace.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory, name))


@dataclass(frozen=True, eq=False)
class TokenizerSpec:
    """A serializable tokenizer definition, so executors do not need the tokenizer file.

    Attributes:
        definition: The tokenizer, in the library's JSON format.
        cuts: Lookup table of the byte pairs that text can safely be split between, or None if
            unknown.
        threads: The minimum number of encoding threads per task.
        by_letter: Whether normalization and pre-tokenization treat a run of letters as one word
            and map each letter independently.
    """

    definition: str
    cuts: np.ndarray | None
    threads: int = 1
    by_letter: bool = False

    @classmethod
    def from_file(cls, path: str) -> "TokenizerSpec":
        definition = Path(path).read_text(encoding="utf-8")
        safe_boundaries = _get_safe_boundaries(json.loads(definition))
        return cls(definition, safe_boundaries, by_letter=safe_boundaries is not None)


class Encoder:
    """A per-task tokenizer that caches the token ids of up to ``most_words`` words."""

    def __init__(self, spec: TokenizerSpec, most_words: int = MAX_CACHED_WORDS) -> None:
        task_context = TaskContext.get()
        num_threads = max(spec.threads, task_context.cpus() if task_context else 1)
        os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()
        os.environ["RAYON_NUM_THREADS"] = str(num_threads)
        self._plain = Tokenizer.from_str(spec.definition)
        self._plain.no_truncation()
        self._plain.no_padding()
        self._separated = _with_separator(self._plain)
        self._spellings = _pretokenize_letters(self._plain) if spec.by_letter else {}
        self._cuts = spec.cuts
        self._most_words = most_words
        self._words = self._ids = pa.chunked_array([], pa.binary())

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids, without adding special tokens. Nulls yield no ids."""
        if self._cuts is None:
            chunks = [
                self._one_by_one(texts[s])
                for s in slices_by_size(texts, _BYTES_PER_CALL)
            ]
            return Ragged.from_binary(
                pa.chunked_array(chunks, pa.binary()), TOKEN_ID_DTYPE
            )
        data, offsets = Ragged.from_binary(texts)
        starts = self._word_starts(data, offsets)
        ids = Ragged.from_binary(
            self._recall(Ragged(data, starts).to_binary()), TOKEN_ID_DTYPE
        )
        return Ragged(ids.values, ids.offsets[np.searchsorted(starts, offsets)])

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(
            data[2:] <= np.flatnonzero(self._cuts.any(axis=0)).max(initial=0)
        )
        prev_bytes = data[indices + 1]
        maybe_unicode_space = (prev_bytes >= 0x80) & _NEAR_WIDE_SPACE[data[indices]]
        is_start = np.zeros(len(data) + 1, bool)
        is_start[indices + 2] = (
            self._cuts[prev_bytes, data[indices + 2]] & ~maybe_unicode_space
        )
        is_start[offsets] = True
        return np.flatnonzero(is_start)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids in the cache, encoding and caching any misses."""
        if len(self._words) > self._most_words:
            # Evict the newest entries, since the earliest words tend to be the most frequent.
            retained = slice(self._most_words // 2)
            self._words, self._ids = self._words[retained], self._ids[retained]
        dict_array = words.dictionary_encode()
        # Build the hash table on this batch's words and probe it with the much larger cache.
        positions = pc.index_in(self._words, dict_array.dictionary)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(dict_array.dictionary)), hits)
        uncached = dict_array.dictionary.take(misses)
        chunks = (
            uncached[s].cast(pa.string())
            for s in slices_by_size(uncached, _BYTES_PER_CALL)
        )
        new_ids = pa.concat_arrays([uncached[:0], *map(self._new_words, chunks)])
        ids = pa.concat_arrays(
            [*self._ids.filter(positions.is_valid()).chunks, new_ids]
        )
        self._words = pa.chunked_array([*self._words.chunks, uncached])
        self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses]))).take(
            dict_array.indices
        )

    def _new_words(self, words: pa.Array) -> pa.Array:
        """Encode words. Alphabetic Latin-1 words go directly to the model, which is 3x faster."""
        if not self._spellings:
            return self._together(words)
        is_alpha = pc.match_substring_regex(words, f"^ ?[{_PLAIN_LETTERS}]+$")
        inputs = (
            word.translate(self._spellings)
            for word in words.filter(is_alpha).to_pylist()
        )
        ids = [
            [token.id for token in tokens]
            for tokens in map(self._plain.model.tokenize, inputs)
        ]
        other_ids = self._together(words.filter(pc.invert(is_alpha)))
        encoded = pa.concat_arrays(
            [other_ids, Ragged.from_lists(ids, TOKEN_ID_DTYPE).to_binary()]
        )
        return encoded.take(pc.sort_indices(pc.sort_indices(is_alpha)))

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode words in groups joined by a separator token, to reduce per-call overhead."""
        if pc.any(pc.match_substring(words, _SEPARATOR)).as_py():
            return self._one_by_one(words)
        delimited = Ragged.from_binary(
            pc.binary_join_element_wise(words, "", _SEPARATOR)
        )
        group_offsets = np.append(
            delimited.offsets[:-1:_WORDS_PER_INPUT], delimited.offsets[-1]
        )
        inputs = Ragged(delimited.values, group_offsets).to_binary().cast(pa.string())
        ids = _encode_with_tokenizer(self._separated, inputs).values
        is_separator = ids == self._separated.token_to_id(_SEPARATOR)
        sizes = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return Ragged(ids[~is_separator], sizes_to_offsets(sizes)).to_binary()

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        return _encode_with_tokenizer(self._plain, texts.fill_null("")).to_binary()


def partition_for_encoding(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and coalesce into partitions sized for tokenization."""
    columns = F.col("doc_id").cast("long"), F.col("text").cast("string")
    return coalesce_by_size(docs.select(*columns), BYTES_PER_TASK)


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of text, one per encoder call."""
    for batch in batches:
        for row_slice in slices_by_size(batch["text"], target_bytes):
            yield batch[row_slice]


def append_end_id(ids: Ragged, end_id: int) -> Ragged:
    """Append ``end_id`` to each document."""
    values = np.insert(ids.values, ids.offsets[1:], end_id)
    return Ragged(values, ids.offsets + np.arange(len(ids.offsets)))


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Tokenize each document in full, returning ``doc_id`` and ``ids`` terminated by ``end_id``.

    The ids are packed into one binary value as little-endian uint32, which is much cheaper in Spark
    than an array column. Null text is treated as empty.
    """
    spec = TokenizerSpec.from_file(tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(spec)
        for batch in text_slices(batches):
            ids = append_end_id(encoder.encode(batch["text"]), end_id)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids.to_binary()})

    return partition_for_encoding(docs).mapInArrow(
        encode_partition, "doc_id long, ids binary"
    )


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return Ragged.from_lists([encoding.ids for encoding in encodings], TOKEN_ID_DTYPE)


def _pretokenize_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin-1 letter, and a leading space, to its normalized, pre-tokenized form."""

    def pretokenize(text: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        ((word, _),) = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return word

    char_map = {letter: pretokenize(letter) for letter in _PLAIN_LETTERS}
    return str.maketrans(char_map | {" ": pretokenize(" a").removesuffix("a")})


def _with_separator(base: Tokenizer) -> Tokenizer:
    """Build a tokenizer that shares the model of ``base`` and splits on the separator token."""
    tokenizer = Tokenizer(base.model)
    tokenizer.normalizer, tokenizer.pre_tokenizer = base.normalizer, base.pre_tokenizer
    added_tokens = [
        token for _, token in sorted(base.get_added_tokens_decoder().items())
    ]
    tokenizer.add_tokens([*added_tokens, AddedToken(_SEPARATOR, normalized=False)])
    return tokenizer


def _get_safe_boundaries(config: dict) -> np.ndarray | None:
    """Return a lookup table of the byte pairs that are safe to split between, or None if unknown.

    Only byte-level tokenizers that split text into words, numbers and punctuation are supported.
    """

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return [] if component is None else component.get(key, [component])

    def is_byte_level(step: dict, use_regex: bool) -> bool:
        settings = (
            step["type"],
            step.get("add_prefix_space"),
            step.get("use_regex", True),
        )
        return settings == ("ByteLevel", False, use_regex)

    def is_split_safe(token: dict) -> bool:
        uses_context = any(token[key] for key in ("single_word", "lstrip", "rstrip"))
        return not uses_context and not any(
            c.isspace() or c in _PUNCTUATION for c in token["content"]
        )

    match get_steps(config["pre_tokenizer"], "pretokenizers"):
        case [only]:
            splits_words = is_byte_level(only, use_regex=True)
        case [first, second]:
            splits_words = first == _WORD_SPLIT and is_byte_level(
                second, use_regex=False
            )
        case _:
            splits_words = False
    if not (
        splits_words
        and all(
            s in _WORDWISE_NORMALIZERS
            for s in get_steps(config["normalizer"], "normalizers")
        )
        and all(map(is_split_safe, config["added_tokens"]))
        and not config["model"].get("dropout")
    ):
        return None
    byte_values = np.arange(256)
    boundaries = (byte_values[:, None] > 0x20) & is_space(byte_values)
    boundaries[np.ix_(list(ascii_letters.encode()), list(_PUNCTUATION.encode()))] = True
    return boundaries
