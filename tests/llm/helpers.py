"""Small document tables built by the tests."""

from __future__ import annotations

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id: int = 0, **columns):
    """A documents table of ``texts`` with ids counted from ``first_id``, in a few partitions."""
    rows = [
        (first_id + i, t, columns.get("lang"), columns.get("source"), None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(3)
