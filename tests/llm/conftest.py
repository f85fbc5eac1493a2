import os

import pytest


@pytest.fixture(autouse=True)
def _vocabulary_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of the vocabularies")
