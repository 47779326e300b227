import pytest

from rinkline.llm.queries import MULTILINGUAL_RANKS_FILE
from rinkline.llm.vocabulary import Vocabulary, resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE))
