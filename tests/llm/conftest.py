from __future__ import annotations

import pytest

#: Columns that a table may bring along and whose names the operators also use inside.
EXTRA = {"n_words": 7, "size": "x", "kept": True, "component_id": 1.5, "found": None, "key": "k", "ids": "i"}


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from texts, or from (doc_id, text, lang, source) rows."""
    schema = ("doc_id long, text string, lang string, source string, n_chars long, n_words int, size string, kept boolean, "
              "component_id double, found string, key string, ids string")

    def build(rows, parts=3):
        rows = [r if isinstance(r, tuple) else (i, r, "en", "src0") for i, r in enumerate(rows)]
        data = [(*r, len(r[1]) if r[1] is not None else None, *EXTRA.values()) for r in rows]
        return spark.createDataFrame(data, schema).repartition(parts)

    return build
