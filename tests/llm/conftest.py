import random

import pytest

LETTERS = "abcdefghij"


def made_text(seed: int, words: int = 60) -> str:
    """Made-up words in lines and sentences."""
    rng = random.Random(seed)
    out = []
    for k in range(words):
        out.append("".join(rng.choices(LETTERS, k=rng.randint(2, 7))) + (".\n" if k % 20 == 19 else "." if k % 7 == 6 else ""))
    return " ".join(out)


ODD_TEXTS = [None, "", " \n\t", "one", "two words", "A" * 5000, "é ß 语言 🙂", "x" + " y" * 3000]


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: copies, near copies, odd texts, repeated rows, missing ids and extra columns."""
    texts = [made_text(k) for k in range(30)]
    texts += [texts[0]] * 20 + [texts[1] + " end"] + ODD_TEXTS
    rows = [(k * 7, t, None if t is None else "aa", "s", 1, 1, "name") for k, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[5], "aa", "s", 1, 1, "x"), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, score int, fp string").repartition(5)
