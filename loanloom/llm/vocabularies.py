"""Read public tokenizer vocabulary files. Executors receive the loaded data and need no file access."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

from loanloom.errors import VocabularyError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"

# Tokenizer JSON files encode printable Latin-1 bytes as themselves and remap the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REMAPPED_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise VocabularyError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(folder, name)


def token_to_bytes(token: str) -> bytes:
    """Convert a token from a byte-level JSON vocabulary to its raw bytes."""
    return token.translate(_REMAPPED_BYTES).encode("latin-1")


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file into a token-to-rank mapping."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }


@dataclass(frozen=True)
class WordPieces:
    """A subword vocabulary split into word-initial and continuation pieces."""

    initial: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def from_marked(cls, tokens: list[str], prefix: str = "##") -> WordPieces:
        """Build from a vocabulary whose continuation pieces start with ``prefix``."""
        return cls(
            frozenset(token.encode() for token in tokens if token),
            frozenset(
                token.removeprefix(prefix).encode()
                for token in tokens
                if token.startswith(prefix)
            )
            - {b""},
        )

    @classmethod
    def from_spaced(cls, tokens: list[bytes]) -> WordPieces:
        """Build from a vocabulary whose word-initial pieces start with a space, including the space-only token."""
        return cls(
            frozenset(token[1:] for token in tokens if token.startswith(b" ")),
            frozenset(
                token for token in tokens if token and not token.startswith(b" ")
            ),
        )


def read_word_pieces(path: Path | str) -> WordPieces:
    """Read pieces from a SentencePiece ``.model``, a ``.tiktoken`` file, a tokenizer ``.json`` or a plain list."""
    path = Path(path)
    content = path.read_bytes()
    if path.suffix == ".model":
        return WordPieces.from_spaced(
            _parse_sentencepiece_model(SentencePieceProcessor(model_proto=content))
        )
    if path.suffix == ".tiktoken":
        return WordPieces.from_spaced(list(parse_ranks(content)))
    if path.suffix != ".json":
        return WordPieces.from_marked([line.decode() for line in content.splitlines()])
    tokenizer = json.loads(content)
    model = tokenizer["model"]
    if model["type"] == "WordPiece":
        return WordPieces.from_marked(
            list(model["vocab"]), model["continuing_subword_prefix"]
        )
    if (tokenizer.get("pre_tokenizer") or {}).get("type") == "ByteLevel":
        return WordPieces.from_spaced(
            [token_to_bytes(token) for token in model["vocab"]]
        )
    raise VocabularyError(f"{path} does not mark the pieces that start a word")


def _parse_sentencepiece_model(model: SentencePieceProcessor) -> list[bytes]:
    pieces = []
    for token_id in range(model.get_piece_size()):
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            pieces.append(bytes([int(piece.strip("<>"), 16)]))
        elif not (model.is_control(token_id) or model.is_unknown(token_id)):
            pieces.append(piece.replace(_WORD_START, " ").encode())
    return pieces
