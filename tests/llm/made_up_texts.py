"""Prose made up for the tests: the same seed gives the same text."""

from __future__ import annotations

import random

SYLLABLES = ["ba", "cor", "den", "fi", "gra", "hol", "im", "ju", "kel", "lo", "mar", "nes", "or", "pu", "ri", "sta"]


def prose(seed: int, words: int = 80, syllables: list[str] | None = None) -> str:
    """Lines of ten made-up words."""
    draw = random.Random(seed)
    made = ["".join(draw.choices(syllables or SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + 10]) + "." for i in range(0, words, 10))


#: Texts that an operator may meet anywhere.
ODD = [None, "", " ", "\n\n", "a", "wort", "  two  spaces \n \n", "\t\x0b", "x" * 5000, "ß É ퟿ 漢字 🙂", "same same same same same"]


def components(items: list[int], links) -> dict[int, int]:
    """Each item's smallest reachable item, by union-find."""
    parent = {i: i for i in items}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in items}
