"""Test that cached, chunked tokenization produces the same token IDs as encoding the full text."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demandprep.errors import InputError
from demandprep.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from demandprep.llm.tokenizer import (
    CachedChunkMapper,
    encode_documents,
    tokenizer_path,
    supports_chunking,
)
from tests.llm.support import encode_token_ids, edge_case_texts


def encode_to_lists(tokenizer_json, texts):
    ids, offsets = encode_documents(
        tokenizer_json, pa.array([text.encode() for text in texts]), end_id=7
    )
    return [document_ids.tolist() for document_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def vocabulary(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text("utf-8")
    assert supports_chunking(json.loads(tokenizer_json))
    return tokenizer_json, Tokenizer.from_str(tokenizer_json)


@given(texts=st.lists(edge_case_texts, min_size=1, max_size=8))
@settings(deadline=None, max_examples=200)
def test_chunked_encoding_matches_full_text_encoding(vocabulary, texts):
    tokenizer_json, tokenizer = vocabulary
    assert encode_to_lists(tokenizer_json, texts) == [
        [*encode_token_ids(tokenizer, text), 7] for text in texts
    ]


def test_falls_back_to_full_text_when_tokens_span_words(byte_tokenizer):
    tokenizer = Tokenizer.from_str(byte_tokenizer.to_str())
    tokenizer.add_tokens(["of the"])
    assert encode_to_lists(tokenizer.to_str(), ["one of the words"]) == [
        [*encode_token_ids(tokenizer, "one of the words"), 7]
    ]


def test_full_cache_evicts_rare_chunks_and_retains_frequent_ones():
    cache_misses = []

    def to_code_points(chunk):
        cache_misses.append(chunk)
        return list(map(ord, chunk))

    mapper = CachedChunkMapper(to_code_points, pa.int16(), cache_bytes=400)
    for suffix in [*range(50), 0]:
        code_points, _ = mapper(pa.array([f"common rare{suffix}".encode()]))
        assert "".join(map(chr, code_points)) == f"common rare{suffix}"
    assert (cache_misses.count("common"), cache_misses.count(" rare0")) == (1, 2)


def test_cache_handles_slot_collisions():
    mapper = CachedChunkMapper(lambda chunk: list(map(ord, chunk)), pa.int16())
    for infixes in ["a", "b", "ab", "", "ba"]:
        text = "".join(f" samehead{infix}sametail" for infix in infixes)
        code_points, _ = mapper(pa.array([text.encode()]))
        assert "".join(map(chr, code_points)) == text


def test_error_names_missing_tokenizer_dir_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(InputError, match="TOKENIZER_DIR"):
        tokenizer_path(BYTE_TOKENIZER)
