"""Small made-up documents with odd rows, for the tests of the corpus tools."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "se", "ta", "vo", "zé") for b in ("ne", "pi", "da", "gu", "ri", "so", "mu", "x,")]


def _text(rng: random.Random, n: int) -> str:
    words = [rng.choice(WORDS) for _ in range(n)]
    return "".join(w + ("\n" if rng.random() < 0.03 else " ") for w in words)


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    rng = random.Random(7)
    texts = [_text(rng, rng.randint(1, 400)) for _ in range(60)]
    for text in texts[:25]:  # near copies: a few words differ
        words = text.split(" ")
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, None, "", " \n\t ", "one", "one", texts[3], texts[3], "*** ### " * 80, "same line\n" * 60, _text(rng, 30_000)]
    return [(10 * i + 3, text, "xx", "made up") for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """With columns whose names the operators also use."""
    return spark.createDataFrame(rows, "doc_id long, text string, row string, listed string")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
