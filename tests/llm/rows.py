"""Small document tables, made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, label string"


def documents(spark, rows, partitions: int = 3):
    """Rows of (doc_id, text) or (doc_id, text, source), with two extra columns whose names operators use themselves."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), 1, "x") for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(partitions)


ODD_TEXTS = [(None, None), (None, "no key"), (1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (4, "other text"), (5, "é ü — 漢字 " * 5)]
