import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from logweir.llm.queries import TOKENIZER_FILENAME
from logweir.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import make_docs_df


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_docs_df(spark, {}).selectExpr("*", "text AS source")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    """A data directory with 200 documents, small enough for brute-force comparison."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_texts(small_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(TOKENIZER_FILENAME)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    """A function that encodes a full text into token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
