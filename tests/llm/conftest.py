"""Fixtures for the tokenizers and the edge-case corpus (as rows, a Parquet directory and a DataFrame)."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from demandprep.llm import queries
from demandprep.llm.tokenizer import tokenizer_path
from tests.llm import odd_corpus


def write_documents(rows: list[dict], data_dir: Path, files: int) -> str:
    table_dir = data_dir / "documents.parquet"
    table_dir.mkdir()
    for file_index in range(files):
        pq.write_table(
            odd_corpus.make_documents_table(rows[file_index::files]),
            table_dir / f"{file_index}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def corpus() -> list[dict]:
    return odd_corpus.documents()


@pytest.fixture(scope="session")
def corpus_dir(corpus: list[dict], tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_documents(corpus, tmp_path_factory.mktemp("corpus"), files=3)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_documents([], tmp_path_factory.mktemp("empty_corpus"), files=1)


@pytest.fixture(scope="session")
def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return queries.read_table(spark, corpus_dir, "documents")


@pytest.fixture(scope="session")
def reordered(spark: SparkSession, corpus: list[dict]) -> DataFrame:
    """Return the same documents with a different row order and partitioning."""
    return spark.createDataFrame(
        odd_corpus.make_documents_table(corpus[::-1])
    ).coalesce(2)


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
