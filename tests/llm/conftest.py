import random

import pytest

DOCUMENTS = "doc_id bigint, text string, source string, size string, n int, node int, content int, digest int, turn int, row int"


def prose(seed: int, words: int) -> str:
    """Made-up words in a random order."""
    pick = random.Random(seed)
    return " ".join(pick.choice(["an", "ther", "whe", "ing", "la", "ver", "os", "ti"]) * pick.randint(1, 2) + pick.choice("aeiou") for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Invented documents with nulls, white space, repeats, a very long text, and columns with misleading names."""
    texts = [None, "", "  \n\t ", "one", prose(1, 80), prose(1, 80), prose(1, 80) + " more", prose(2, 60_000), "İß  é x\r\n\x00 <|endoftext|>"]
    rows = [(i, t, [None, "b", "a"][i % 3], "x", None, 1, 2, 3, 4, 5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], rows[4]], DOCUMENTS)


@pytest.fixture(scope="session")
def no_rows(odd_rows):
    return odd_rows.limit(0)


@pytest.fixture(scope="session")
def tokenizer_spec():
    import os

    def read(name: str) -> str:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return file.read()

    return read
