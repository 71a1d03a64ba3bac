from __future__ import annotations

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, component_id string, row string, text_key int"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from (doc_id, text) pairs, with other columns whose names operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "own", "own", 7) for i, t in rows], DOC_SCHEMA)
    return make
