"""Small made-up documents with odd rows; all credentials in these tests are invented."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, ids string, row string, mix string, score string"
FRENCH = "le chat est sur la table et la pluie tombe dans le jardin avec les enfants"
ENGLISH = "the cat sat on the table and the rain fell in the garden with the children"


@pytest.fixture(scope="session")
def table(spark):
    """Makes a documents table of (doc_id, text, lang, source) with further columns whose names
    clash with those that jobs use inside."""
    def make(rows):
        rows = [(*r, None, None)[:4] if len(r) < 4 else r for r in rows]
        return spark.createDataFrame([(*r, len(r[1] or ""), "x", "y", "z", "m", "s") for r in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, empty and blank texts, one very long text, ties and a repeated row."""
    return [(1, ENGLISH, "en", "a"), (2, FRENCH, "fr", "b"), (3, None, "en", "a"), (4, "", None, None),
            (5, " \t\n", "fr", "b"), (None, ENGLISH + " twice", "en", None), (7, ENGLISH, "en", "a"),
            (8, FRENCH, None, "b"), (8, FRENCH, None, "b"), (9, (ENGLISH + " ") * 4000, "en", "a"),
            (10, "x" * 300_000, "en", "c"), (11, "日本語 É́ 12 !!", None, "c")]
