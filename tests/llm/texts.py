"""Invented texts for tests."""

import random

SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "da", "vel", "or", "ith", "ne", "pra", "gul", "é", "ño"]


def prose(seed: int, words: int, syllables: list[str] = SYLLABLES) -> str:
    """Invented sentences on some lines."""
    pick = random.Random(seed)
    out = []
    while len(out) < words:
        out += ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(pick.randint(4, 9))]
        out[-1] += pick.choice([".", ".\n", ",", "!"])
    return " ".join(out[:words]).replace("\n ", "\n")


def odd_texts() -> list[str | None]:
    """Texts at the edges of what documents hold; all are made up for the tests."""
    same = prose(1, 80)
    return [
        None,
        "",
        " ",
        "\n\n\t",
        "word",
        "a b c d",
        same,
        same,
        same.replace(" ", "  "),
        prose(2, 30_000),
        "x" * 70_000,
        "line one here\nline one here\n\nline one here",
        "buy now buy now buy now buy now $$$ ***",
        "z z   \x1c\x85 tab\x0bvertical\x0cfeed \U0001f600 é ﻿<|endoftext|>",
        "API_KEY = 'abcdEFGH1234567' and AKIA" + "Z9" * 9 + " then deadbeef" + "0123" * 4,
        "ends with blanks   ",
    ]
