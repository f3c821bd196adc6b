"""Small made-up tables for the text operators, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, size int"


def documents(seed: int = 3) -> list[tuple]:
    """Invented texts with copies, near copies, shared passages, missing and empty texts.

    ``size`` is an extra column whose name the operators use themselves.
    """
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice(["ka", "lo", "mi", "ré", "tu", "ß", "ne"]) for _ in range(pick.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = text(70)
    texts = [text(pick.randint(1, 120)) for _ in range(60)]
    texts += texts[:12] + [t.replace(" ", "\n\t") for t in texts[12:20]]
    texts += [text(20) + " " + shared + " " + text(20) for _ in range(5)]
    texts += [t + " " + word() for t in texts[20:30]]
    texts += [None, None, "", " \n ", "x", "ab" * 900, "é" * 300, text(6000), "A b C", "a B c"]
    return [(i, t, pick.choice(["en", "fr", None]), pick.choice(["a", "a", "a", "b", "ä", None]), -1) for i, t in enumerate(texts)]
