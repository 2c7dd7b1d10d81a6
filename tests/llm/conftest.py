import base64
from pathlib import Path

import pytest
import tiktoken

from fareloom.llm.byte_bpe import (
    MULTILINGUAL_RANKS_FILE,
    SPLIT_PATTERN,
    load_tiktoken_definition,
)
from fareloom.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_definition() -> str:
    return load_tiktoken_definition(resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE))


@pytest.fixture(scope="session")
def plain_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
