import pytest
from tokenizers import Tokenizer

from shiplag.llm import joins
from shiplag.llm.queries import tokenizer_path


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text into reference token IDs with the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def salted_joins(monkeypatch, session_setting):
    """Force salted joins by treating small lookup tables as too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
