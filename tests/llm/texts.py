"""Made-up texts for the tests, odd ones among them."""

from __future__ import annotations

import random

ODD = [None, "", " \t\n", "one", "two words", "É Ü ß", "a" * 70_000, "the the the the the the the the",
       "\x00 null byte", "line\r\nbreak\x0bfeed\x0c", "日本語 の テキスト", "é composed"]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary):x}{draw.choice(['', '', ',', '.'])}"
                    for _ in range(words))
