"""A documents table built from texts."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Ids count from 1; the last columns have names that operators also use inside."""

    def build(texts, langs=None, sources=None):
        rows = [(i + 1, text, langs[i] if langs else "en", sources[i] if sources else "web", "kept", 7)
                for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, component string, line_no int")

    return build
