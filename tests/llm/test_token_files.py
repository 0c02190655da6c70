"""Test Simple-8b and token file round trips, and compare the word layout with a reference encoder."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandprep.errors import InputError
from demandprep.llm import files, queries, simple8b
from demandprep.llm.token_files import (
    EncodingSettings,
    TokenFile,
    read_token_files,
    write_token_files,
)
from demandprep.llm.tokenizer import tokenizer_path
from tests.llm.support import checksum, encode_token_ids

any_bit_width_ints = st.integers(0, 32).flatmap(
    lambda bits: st.integers(max(0, 2**bits - 3), 2**bits - 1)
)
value_runs = st.lists(
    st.tuples(any_bit_width_ints, st.sampled_from([1, 2, 7, 250])), max_size=10
)


def reference_pack_words(block, escape_threshold):
    values = [n + 1 if n < escape_threshold else 0 for n in block]
    values += [n - escape_threshold for n in block if n >= escape_threshold]
    layouts = list(
        enumerate(
            zip(
                simple8b.SELECTOR_COUNTS.tolist(),
                simple8b.SELECTOR_BIT_WIDTHS.tolist(),
                strict=True,
            )
        )
    )
    while values:
        for selector, (count, width) in layouts:
            if count <= len(values) and max(values[:count]) < 2**width:
                yield selector << 60 | sum(
                    value << slot * width for slot, value in enumerate(values[:count])
                )
                values = values[count:]
                break


@given(
    value_runs,
    st.sampled_from([1, 5, 256, 1024]),
    st.sampled_from([0, 6, 2**15 - 1, 2**32 - 1]),
)
@settings(deadline=None)
def test_simple8b_matches_reference_encoder_and_round_trips(
    runs, block_size, escape_threshold
):
    ids = [value for value, run_length in runs for _ in range(run_length)]
    blocks = [
        ids[start : start + block_size] for start in range(0, len(ids), block_size)
    ]
    expected = [list(reference_pack_words(block, escape_threshold)) for block in blocks]
    words, words_per_block = simple8b.encode(
        np.array(ids, np.uint32), block_size, escape_threshold
    )
    assert words.tolist() == [word for block in expected for word in block]
    assert words_per_block.tolist() == list(map(len, expected))
    ids_per_block = np.array(list(map(len, blocks)), np.int64)
    assert (
        simple8b.decode(
            words, words_per_block, ids_per_block, escape_threshold
        ).tolist()
        == ids
    )


def test_documents_round_trip_in_doc_id_order(
    spark, corpus, corpus_dir, byte_tokenizer
):
    rows = sorted(
        queries.stored_token_ids(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    encoded = [
        (row["doc_id"], [*encode_token_ids(byte_tokenizer, row["text"]), 2])
        for row in corpus
    ]
    expected = Counter((doc_id, len(ids), checksum(ids)) for doc_id, ids in encoded)
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert [row.doc_id for row in rows] == [
        *sorted(row.doc_id for row in rows[:-2]),
        None,
        None,
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )


def test_multiple_files_form_one_stream_with_random_access(
    spark, corpus_dir, byte_tokenizer, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    documents = queries.read_table(session, corpus_dir, "documents").filter(
        "doc_id BETWEEN 10 AND 150"
    )
    texts = [row.text for row in documents.orderBy("doc_id").collect()]
    stream = [
        token
        for text in texts
        for token in [*encode_token_ids(byte_tokenizer, text), 9]
    ]
    tokenizer_file = tokenizer_path(queries.BYTE_TOKENIZER)
    manifest = write_token_files(
        documents,
        str(tmp_path),
        tokenizer_file,
        end_id=9,
        coding=EncodingSettings(block_ids=64),
    )

    rows = read_token_files(session, str(tmp_path)).collect()
    assert all(
        np.frombuffer(r.ids, "<u4").tolist() == stream[r.start : r.start + r.n_tokens]
        for r in rows
    )
    assert sum(row.n_tokens for row in rows) == len(stream)
    assert manifest.count() == 3
    for entry in manifest.collect():
        with files.open_input_file(str(tmp_path / entry.file)) as input_file:
            assert input_file.size() == entry.n_bytes < 2.5 * entry.n_tokens
            for start, end in [
                (0, 0),
                (5, 9),
                (63, 129),
                (entry.n_tokens - 3, entry.n_tokens),
            ]:
                actual = TokenFile(input_file).ids(start, end)
                assert (
                    actual.tolist() == stream[entry.start + start : entry.start + end]
                )


def test_rejects_file_without_trailer():
    with pytest.raises(InputError, match="not a complete"):
        TokenFile(pa.BufferReader(bytes(800)))
