import pytest

# Odd rows for every operator: null, empty, blank and repeated texts, and a column whose name an operator might use.
ODD_TEXTS = [None, "", "  \n\t ", "one", "one", "é ü x\x1cy", "a b a b a b a b", "word " * 3000]


@pytest.fixture
def odd_docs(spark):
    rows = [(k, text, None if k % 3 == 0 else "en", None, None, "x", 7) for k, text in enumerate(ODD_TEXTS)]
    rows.append(rows[4])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "lang_pred string, n int")
