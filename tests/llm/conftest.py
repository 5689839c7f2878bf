import os

import pytest
from tokenizers import Tokenizer

from crosscut.llm.tokens import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
