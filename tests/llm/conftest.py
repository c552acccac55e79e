"""Builders of small document tables."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) pairs or plain texts."""

    def build(rows):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        full = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in pairs]
        return spark.createDataFrame(full, DOCUMENTS)

    return build
