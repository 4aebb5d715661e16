"""Parse a SentencePiece model file and build an equivalent tokenizer with the tokenizers library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

import numpy as np
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARSMAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
UNIGRAM, BPE = 1, 2
# Size in bytes of each fixed-width protobuf wire type.
_FIXED_SIZES = {1: 8, 5: 4}


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType

    @property
    def matches_text(self) -> bool:
        return self.kind in (PieceType.NORMAL, PieceType.USER_DEFINED)


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and settings of a unigram or BPE model. A piece's token ID is its index."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    charsmap: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized model protobuf. Raise ``ValueError`` if the model is unsupported."""
        fields = list(_fields(content))
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        if trainer.get(_ALGORITHM, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer.get(_MARKER_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "only models that mark a space at the start of a piece are supported"
            )
        return cls(
            pieces=[
                _parse_piece(value) for number, value in fields if number == _PIECES
            ],
            algorithm=trainer.get(_ALGORITHM, UNIGRAM),
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            charsmap=normalizer.get(_CHARSMAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )

    def cleaning_steps(self) -> list[normalizers.Normalizer]:
        """Return the normalizers applied before spaces are escaped. Decoding does not undo them."""
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(" +"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
        return steps

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for text that is already normalized and has its dummy prefix."""
        # Escaped text has no spaces, so a leading space stops special tokens like <s> from matching.
        tokens = [
            (
                piece.text
                if piece.matches_text or piece.kind == PieceType.BYTE
                else f" {piece.text}"
            )
            for piece in self.pieces
        ]
        unk_id = next(
            i for i, piece in enumerate(self.pieces) if piece.kind == PieceType.UNKNOWN
        )
        build_model = self._unigram if self.algorithm == UNIGRAM else self._bpe
        tokenizer = Tokenizer(build_model(tokens, unk_id))
        tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(SPACE_MARKER, " "),
                decoders.ByteFallback(),
                decoders.Fuse(),
            ]
        )
        user_tokens = (
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        )
        tokenizer.add_tokens(
            [AddedToken(text, normalized=True) for text in user_tokens]
        )
        return tokenizer

    def cuts(self) -> np.ndarray:
        """Return a byte-pair mask of safe split points: word boundaries that no piece spans."""
        texts = {
            p.text.replace(SPACE_MARKER, " ").encode()
            for p in self.pieces
            if p.matches_text
        }
        delimiters = [
            code for code in b" \n.," if self.byte_fallback or bytes([code]) in texts
        ]
        can_split = np.zeros((256, 256), bool)
        can_split[:, delimiters] = True
        # Split literal text such as <0x0A>, which the library would otherwise match as a byte token.
        can_split[ord("<"), ord("0")] = can_split[ord("0"), ord("x")] = (
            self.byte_fallback
        )
        codes = np.frombuffer(b"\xff".join(texts), np.uint8)
        can_split[codes[:-1], codes[1:]] = False
        return can_split

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token ID."""

        def decode_piece(piece: Piece) -> bytes:
            if piece.kind == PieceType.BYTE:
                return bytes.fromhex(piece.text[3:5])
            text = {PieceType.CONTROL: "", PieceType.UNKNOWN: self.unknown_surface}.get(
                piece.kind
            )
            return (
                piece.text.replace(SPACE_MARKER, " ") if text is None else text
            ).encode()

        return [decode_piece(piece) for piece in self.pieces]

    def _unigram(self, tokens: list[str], unk_id: int) -> models.Model:
        # A byte token must score below its six characters combined, in case the literal is not split.
        penalty_score = 7 * min(piece.score for piece in self.pieces) - 1
        scores = [
            piece.score if piece.matches_text else penalty_score
            for piece in self.pieces
        ]
        return models.Unigram(list(zip(tokens, scores)), unk_id, self.byte_fallback)

    def _bpe(self, tokens: list[str], unk_id: int) -> models.Model:
        """Build a BPE model. The file stores no merges, so rank them by the merged piece's score.

        Higher scores merge first, and ties go to the leftmost pair. Scores only tie within runs of
        spaces, where the leftmost pair is the one with the longest left part.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            merges,
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type == 2:
            size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        elif size := _FIXED_SIZES.get(wire_type):
            value = message[offset : offset + size]
            offset = offset + size
        else:
            raise ValueError("not a SentencePiece model")
        if offset > len(message):
            raise ValueError("the model file is cut short")
        yield number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, start + i + 1
    raise ValueError("the model file is cut short")
