"""Documents for the tests of the corpus operations."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, node string, n int"
SYLLABLES = {"en": ["the", "ing", "er", "and", "th", "on", "re", "wh"], "fr": ["é", "eau", "que", "oi", "le", "è", "ou", "tion"]}


def prose(seed: int, words: int = 60, lang: str = "en") -> str:
    """Made-up words from a language's syllables."""
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def make(spark):
    """Build documents from texts; the last two columns only clash with names that the library uses."""
    def build(texts: list[str | None], lang: list[str | None] | str = "en"):
        langs = [lang] * len(texts) if isinstance(lang, str) else lang
        rows = [(i, t, la, f"s{i % 3}", len(t or ""), "x", 1) for i, (t, la) in enumerate(zip(texts, langs, strict=True))]
        return spark.createDataFrame(rows, DOCUMENTS)
    return build
