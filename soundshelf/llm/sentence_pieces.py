"""SentencePiece encoding and decoding of a corpus, with the tokenizers library as the backend."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import normalizers

from soundshelf.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from soundshelf.llm.texts import Ragged, slices_by_size
from soundshelf.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encoder,
    TokenizerSpec,
    partition_for_encoding,
    text_slices,
)

THREADS = 2


def encode_pieces(
    docs: DataFrame, model_file: str, verify: bool = False, threads: int = THREADS
) -> DataFrame:
    """Encode each full text, returning ``doc_id`` and ``ids`` (little-endian 32-bit integers).

    Null or empty text produces no token ids, and control piece names in the input are encoded as
    ordinary text. There is one output row per input row, including rows with a duplicate or null
    ``doc_id``. Empty input returns no rows. Other columns are ignored.

    Args:
        verify: Add ``parity`` (the ids match the sentencepiece library's for the full text) and
            ``round_trip`` (the ids decode back to the input). Text that is changed by
            normalisation, or that contains a literal space marker, does not round-trip.
        threads: Minimum number of encoding threads per task.
    """
    model_bytes = Path(model_file).read_bytes()
    model = PieceModel.parse(model_bytes)
    spec = TokenizerSpec(model.tokenizer().to_str(), model.cuts(), threads)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(spec)
        normalizer = TextNormalizer(model)
        reference = SentencePieceProcessor(model_proto=model_bytes) if verify else None
        for batch in text_slices(batches):
            texts = batch["text"].fill_null("").cast(pa.string())
            ids = encoder.encode(normalizer.prepare(texts)).to_binary()
            for chunk in slices_by_size(texts):
                columns = {"doc_id": batch["doc_id"][chunk], "ids": ids[chunk]}
                if verify:
                    expected_ids = reference.encode(
                        texts[chunk].to_pylist(), num_threads=1
                    )
                    expected_ids = Ragged.from_lists(
                        expected_ids, TOKEN_ID_DTYPE
                    ).to_binary()
                    columns["parity"] = pc.equal(ids[chunk], expected_ids)
                    columns["round_trip"] = pc.equal(
                        normalizer.restore(ids[chunk]), texts[chunk]
                    )
                yield pa.record_batch(columns)

    verify_fields = ", parity boolean, round_trip boolean" if verify else ""
    return partition_for_encoding(docs).mapInArrow(
        encode_partition, f"doc_id long, ids binary{verify_fields}"
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string, control pieces are skipped, and invalid UTF-8 is
    replaced with U+FFFD. An out-of-vocabulary id raises an error.
    """
    model = PieceModel.from_file(model_file)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer(model)
        for batch in batches:
            for chunk in slices_by_size(batch["ids"]):
                texts = normalizer.restore(batch["ids"][chunk])
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], "text": texts})

    ids_df = encoded.select(F.col("doc_id").cast("long"), "ids")
    return ids_df.mapInArrow(decode_partition, "doc_id long, text string")


class TextNormalizer:
    """A model's document-level preprocessing for encoding and postprocessing for decoding."""

    def __init__(self, model: PieceModel) -> None:
        steps = model.cleaning_steps()
        self._cleaner = normalizers.Sequence(steps) if steps else None
        self._model = model
        self._surfaces = pa.array(model.surfaces(), pa.binary())

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Normalise the texts and, if the model uses a dummy prefix, add it to non-empty ones."""
        if self._cleaner is not None:
            texts = pa.array(
                map(self._cleaner.normalize_str, texts.to_pylist()), pa.string()
            )
        if not self._model.dummy_prefix:
            return texts
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
        )

    def restore(self, encoded: pa.Array) -> pa.Array:
        """Decode each row of token ids back to text."""
        ids = Ragged.from_binary(encoded, TOKEN_ID_DTYPE)
        piece_bytes = Ragged.from_binary(self._surfaces.take(ids.values))
        texts = (
            Ragged(piece_bytes.values, piece_bytes.offsets[ids.offsets])
            .to_binary()
            .to_pylist()
        )
        prefix_lengths = map(
            self._leading_markers, np.split(ids.values, ids.offsets[1:-1])
        )
        stripped = (
            text[skip:].decode(errors="replace")
            for text, skip in zip(texts, prefix_lengths)
        )
        return pa.array(stripped, pa.string())

    def _leading_markers(self, ids: np.ndarray) -> int:
        """Count the leading space markers that do not represent a space in the original text."""
        model, n_markers = self._model, 0
        pieces = (model.pieces[token_id] for token_id in ids)
        for piece in (piece for piece in pieces if piece.kind != PieceType.CONTROL):
            n_markers += piece.text.startswith(SPACE_MARKER)
            if piece.text != SPACE_MARKER or not model.squeeze_spaces:
                break
        return n_markers if model.dummy_prefix or model.squeeze_spaces else 0
