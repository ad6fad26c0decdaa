"""Short documents for the tests, made up here: null, empty, blank, repeated and odd ones."""

from __future__ import annotations

import random

ODD = [
    None, "", " \n\t ", "one", "One two", "a b c d", "A b C d", "é è ê ñ ü", "x\u00a0y z", "\x00a\x1fb c",
    "line\nline\n\nline\n", "z" * 5000, "tail without end", "\U0001f600 \U0001f600 ok", "1 2 3 4 5 6 7 8 9 10 11 12",
]


def made_up_texts(n: int, seed: int = 3, copies: float = 0.5) -> list[str | None]:
    """``n`` texts: the odd ones, random prose, and edited or exact copies of earlier texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéüñ", k=rng.randint(1, 7))) for _ in range(300)]
    texts: list[str | None] = list(ODD)
    while len(texts) < n:
        if rng.random() < copies and texts[-1]:
            words = rng.choice([t for t in texts if t]).split(" ")
            for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            words = rng.choices(vocabulary, k=rng.choice([3, 8, 30, 80, 200]))
            texts.append("".join(w + rng.choice([" ", " ", " ", ", ", "\n", ".  "]) for w in words))
    return texts
