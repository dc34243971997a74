import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

WIDE = "doc_id long, text string, score double, n_lines long, fingerprint string, secrets string, mix string, lang string, source string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents made for a test, with extra columns named like those that operators add."""
    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, t, 0.5, 1, "x", "y", "z", "en", None) for i, t in zip(ids, texts)], WIDE)
    return make
