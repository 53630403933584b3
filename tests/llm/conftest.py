"""One Spark session for the text operators; Python workers need the repository on their path."""

from __future__ import annotations

import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)


@pytest.fixture
def docs(spark):
    """Makes documents with a clashing extra column; all texts are made up for the tests."""
    def make(texts, **extra):
        columns = {"doc_id": range(len(texts)), "text": texts, "source": ["s"] * len(texts),
                   "score": ["old"] * len(texts)} | extra
        kinds = {"doc_id": "long"}
        return spark.createDataFrame(list(zip(*columns.values())),
                                     ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))
    return make
