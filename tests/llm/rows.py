"""Small tables with odd rows, invented for the tests, and plain-Python readings of text."""

from __future__ import annotations

import random

SPACE = " \t\n\x0b\x0c\r"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def words(text: str | None) -> list[str]:
    for space in SPACE[1:]:
        text = (text or "").replace(space, " ")
    return [w for w in (text or "").split(" ") if w]


def prose(rng: random.Random, count: int, vocabulary: int = 4000) -> str:
    """Invented words, a sentence a line."""
    made = [f"{'aeiouy'[n % 6]}{'bcdfglmnprst'[n % 12]}{n:x}é"[: 3 + n % 5] + "n" for n in (rng.randrange(vocabulary) for _ in range(count))]
    return "\n".join(" ".join(made[i : i + 9]).capitalize() + "." for i in range(0, count, 9))


def odd_documents(rng: random.Random) -> list[tuple]:
    """NULLs in every column, empty and white-space texts, repeated rows, an id with two texts, ties."""
    text = prose(rng, 60)
    return [
        (1, text, "en", "a", len(text)),
        (1, text, "en", "a", len(text)),
        (1, prose(rng, 40), "en", "a", None),
        (2, None, None, None, None),
        (3, "", "en", "b", 0),
        (4, " \t\n\x0b\x0c\r", "en", "b", 6),
        (None, text, "fr", "b", len(text)),
        (None, text, "fr", "b", len(text)),
        (None, None, None, None, None),
        (5, "word", "de", "c", 4),
        (6, "a" * 5000, "de", "c", 5000),
        (7, prose(rng, 4000), "en", "c", None),
        (-8, text.upper(), "en", None, len(text)),
    ]
