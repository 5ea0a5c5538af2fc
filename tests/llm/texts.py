"""Documents made up for the tests: random words, copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_shingles long"
WORDS = ["".join(random.Random(i).choices("abcdefghij", k=5)) for i in range(400)]


def documents(seed: int = 1, count: int = 60) -> list[tuple]:
    """Rows of ``SCHEMA``; ``n_shingles`` only clashes with a result's column."""
    rng = random.Random(seed)
    texts = []
    for i in range(count):
        words = rng.choices(WORDS, k=rng.choice([3, 20, 60, 150]))
        if i % 4 == 1 and texts[i - 1]:
            words = texts[i - 1].split()
            words[rng.randrange(len(words))] = "changed"
        if i % 7 == 2:
            words[1:1] = WORDS[:30]  # a passage that many documents share
        texts.append(" ".join(words))
    texts += [texts[5], texts[5].upper(), "", None, " \n\t", "word", "Äpfel 日本 ok", "x" * 200_000, "a b c d " * 5_000]
    return [(i, text, "en" if i % 9 else None, f"s{i % 3}" if i % 8 else None, 7) for i, text in enumerate(texts)]


def classes(ids: list[int], linked) -> dict[int, int]:
    """The smallest id that each id reaches by links, by comparing all pairs."""
    top = {i: i for i in ids}

    def root(i: int) -> int:
        while top[i] != i:
            i = top[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = root(a), root(b)
                top[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}
