"""Load tokenizers whose tokens map directly to the bytes of a text: byte-level BPE and SentencePiece."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from demandprep.errors import InputError
from demandprep.llm.tasks import sizes_to_offsets
from demandprep.llm.tokenizer import (
    BYTE_ALPHABET,
    build_chunk_encoder,
    find_chunk_starts,
)
from demandprep.sources.storage import Location

SPACE_MARK = "▁"
SPACE_MARKER = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token ID, and an ``encode`` function that expects text with a space prepended.

    If ``by_chunks`` is true, encoding chunk by chunk gives the same IDs as encoding the whole text. Special
    tokens are never emitted; their strings are encoded as plain text.
    """

    spellings: list[bytes]
    encode: Callable[[str], list[int]]
    by_chunks: bool

    @classmethod
    def of(cls, content: bytes) -> Vocabulary:
        """Build a vocabulary from the contents of a tokenizer JSON file or a SentencePiece model."""
        return (
            cls._of_json(json.loads(content))
            if _is_json(content)
            else cls._of_pieces(content)
        )

    @classmethod
    def _of_json(cls, definition: dict) -> Vocabulary:
        has_word_markers = any(
            map(
                definition["model"].get,
                ("continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        if has_word_markers or (definition["decoder"] or {}).get("type") != "ByteLevel":
            raise InputError(
                "the tokens of this tokenizer don't spell out bytes, so they can't be aligned"
            )
        non_special_tokens = [
            token for token in definition["added_tokens"] if not token["special"]
        ]
        vocab_items = definition["model"]["vocab"].items()
        bytes_by_id = {
            token_id: token.translate(SPACE_MARKER).encode("latin-1", "replace")
            for token, token_id in vocab_items
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in non_special_tokens
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        return cls(
            token_bytes,
            *build_chunk_encoder(json.dumps(definition), special_as_text=True),
        )

    @classmethod
    def _of_pieces(cls, model_proto: bytes) -> Vocabulary:
        processor = SentencePieceProcessor(model_proto=model_proto)

        def id_to_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else _restore_spaces(piece).encode()
            )

        token_bytes = list(map(id_to_bytes, range(len(processor))))
        probe = " a  b\n"
        preserves_whitespace = (
            _restore_spaces(processor.normalize(probe)) == f" {probe}"
        )
        merges_newlines = any(
            b"\n" in token and len(token) > 1 for token in token_bytes
        )
        if not preserves_whitespace or merges_newlines or _spans_chunks(token_bytes):
            adds_prefix_space = processor.normalize("a").startswith(SPACE_MARK)
            return cls(
                token_bytes,
                lambda text: processor.encode(text[adds_prefix_space:]),
                by_chunks=False,
            )
        # The model prepends a space to every input. Absorb it with a newline, which never merges, and drop those IDs.
        n_prefix_tokens = len(processor.encode("\n"))
        return cls(
            token_bytes,
            lambda chunk: processor.encode(f"\n{chunk}")[n_prefix_tokens:],
            by_chunks=True,
        )


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a vocabulary file, to be serialized with each task."""
    return (
        Location(spark, path).read_bytes()
        if urlsplit(path).scheme
        else Path(path).read_bytes()
    )


def _is_json(content: bytes) -> bool:
    return content.lstrip().startswith(b"{") and content.rstrip().endswith(b"}")


def _restore_spaces(piece: str) -> str:
    return piece.replace(SPACE_MARK, " ")


def _spans_chunks(token_bytes: list[bytes]) -> bool:
    """Return whether a chunk boundary could fall inside any token.

    Each token is prefixed with letters, since that context allows every kind of boundary.
    """
    prefix = b"xxx"
    starts = sizes_to_offsets([len(prefix) + len(token) for token in token_bytes])
    boundaries = find_chunk_starts(
        np.frombuffer(b"".join(prefix + token for token in token_bytes), np.uint8)
    )
    return not np.isin(boundaries, np.concatenate([starts, starts + len(prefix)])).all()
