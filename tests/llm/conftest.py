import pytest
from tokenizers import Tokenizer

from gleanery.llm.queries import TOKENIZER
from gleanery.llm.tokens import resolve_tokenizer_path
from tests.llm.samples import with_conflicting_columns


@pytest.fixture(scope="session")
def corpus(spark):
    """Build a documents DataFrame from texts (IDs start at 0) or (id, text) pairs, adding conflicting columns."""

    def create_documents_df(rows):
        pairs = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return with_conflicting_columns(
            spark.createDataFrame(pairs, "doc_id bigint, text string")
        )

    return create_documents_df


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that gets token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
