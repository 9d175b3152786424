import pytest

# Texts made up for the tests: odd white space, special-token strings, other scripts, long runs.
ODD_TEXTS = ["", None, " ", "a", "  two  spaces\t\n", "<|endoftext|> don't I'LL", "你好世界 مرحبا 👍🏽 é", "½²③ 12 \x85 　x",
             "word " * 3000, "x" * 5000, "1" * 3000, "!?; 12", "same text here twice", "same text here twice"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with null columns and an extra column whose name clashes with operator outputs."""
    rows = [(i, text, None, None, None, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string").cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
