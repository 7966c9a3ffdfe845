"""Subword vocabularies loaded from published tokenizer files."""

import base64
import json
from collections.abc import Iterable
from dataclasses import dataclass, replace
from pathlib import Path

from sheafcast.llm.pretokenizer import Pretokenizer

# Markers for a word continuation (WordPiece) and for the space before a word-initial piece (SentencePiece).
_WORDPIECE_CONTINUATION = "##"
_SENTENCEPIECE_SPACE = "▁"
# Byte-level vocabularies encode visible bytes as Latin-1 characters and the rest sequentially from U+0100.
_INVISIBLE_BYTES = dict(
    enumerate(
        (byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()),
        0x100,
    )
)


@dataclass(frozen=True)
class Vocabulary:
    """Word-initial and continuation pieces as UTF-8 bytes. An empty word-initial piece is a standalone space."""

    first_pieces: frozenset[bytes]
    later_pieces: frozenset[bytes]
    pretokenizer: Pretokenizer = Pretokenizer()

    @classmethod
    def from_wordpieces(
        cls, pieces: Iterable[str], continuation: str = _WORDPIECE_CONTINUATION
    ) -> "Vocabulary":
        """Build a vocabulary from WordPiece tokens such as ``un`` and ``##able``."""
        pieces = set(filter(None, pieces))
        continuation_pieces = {
            piece
            for piece in pieces
            if piece.startswith(continuation) and piece != continuation
        }
        return cls(
            frozenset(piece.encode() for piece in pieces - continuation_pieces),
            frozenset(
                piece.removeprefix(continuation).encode()
                for piece in continuation_pieces
            ),
        )

    @classmethod
    def from_spaced_pieces(cls, pieces: Iterable[bytes]) -> "Vocabulary":
        """Build a vocabulary from pieces where a leading space marks the start of a word."""
        pieces = set(filter(None, pieces))
        initial_pieces = {piece for piece in pieces if piece.startswith(b" ")}
        return cls(
            frozenset(piece[1:] for piece in initial_pieces),
            frozenset(pieces - initial_pieces),
        )


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece ``.model``, a ``.tiktoken`` rank file, a WordPiece ``.txt`` or a tokenizer's ``.json``.

    A ``.json`` file may contain byte-level BPE or WordPiece; for WordPiece, the declared :class:`Pretokenizer`
    is loaded too. The file is read on the driver, so executors don't need access to it.
    """
    file = Path(path)
    match file.suffix:
        case ".model":
            return Vocabulary.from_spaced_pieces(_read_sentencepiece_pieces(file))
        case ".tiktoken":
            return Vocabulary.from_spaced_pieces(
                map(base64.b64decode, file.read_bytes().split()[::2])
            )
        case ".txt":
            return Vocabulary.from_wordpieces(file.read_text("utf-8").split("\n"))
        case ".json":
            tokenizer = json.loads(file.read_text("utf-8"))
            if (model := tokenizer["model"]).get("type") == "WordPiece":
                vocabulary = Vocabulary.from_wordpieces(
                    model["vocab"], model["continuing_subword_prefix"]
                )
                return replace(
                    vocabulary, pretokenizer=Pretokenizer.declared_by(tokenizer)
                )
            if (tokenizer.get("pre_tokenizer") or {}).get("type") == "ByteLevel":
                return Vocabulary.from_spaced_pieces(_byte_level_pieces(tokenizer))
    raise ValueError(
        f"{path} is no SentencePiece model, rank file, WordPiece or byte-level vocabulary."
    )


def byte_level_bytes(entry: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    return entry.translate(_INVISIBLE_BYTES).encode("latin-1")


def sentencepiece_id_to_bytes(model, token_id: int) -> bytes:
    """Decode a SentencePiece token id to bytes. Control and unknown tokens decode to empty bytes."""
    piece = model.id_to_piece(token_id)
    if model.is_byte(token_id):
        return bytes([int(piece.strip("<>"), 16)])
    is_special = model.is_control(token_id) or model.is_unknown(token_id)
    return b"" if is_special else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()


def _byte_level_pieces(tokenizer: dict) -> Iterable[bytes]:
    special_tokens = {token["content"] for token in tokenizer.get("added_tokens", [])}
    return map(byte_level_bytes, tokenizer["model"]["vocab"].keys() - special_tokens)


def _read_sentencepiece_pieces(file: Path) -> Iterable[bytes]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=file.read_bytes())
    return (
        sentencepiece_id_to_bytes(model, token_id)
        for token_id in range(model.get_piece_size())
    )
