import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir(tables_root):
    return os.path.join(tables_root, "sf0.01")
