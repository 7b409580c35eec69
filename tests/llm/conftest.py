"""Document rows for the text operator tests, all made up."""

import pytest

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from ``(doc_id, text[, lang[, source]])`` rows."""

    def build(rows, lang="en", source="web"):
        full = []
        for row in rows:
            doc_id, text, *rest = row
            full.append((doc_id, text, rest[0] if rest else lang, rest[1] if len(rest) > 1 else source, len(text or "")))
        return spark.createDataFrame(full, DOCUMENT_COLUMNS)

    return build
