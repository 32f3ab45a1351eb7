import pytest

from plugtrace.llm.queries import TRAINING_TOKENIZER
from plugtrace.llm.tokens import Vocabulary
from tests.llm.corpus import tokenizer_file


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(tokenizer_file(TRAINING_TOKENIZER))
