"""Plain definitions that the operators are compared with, and small odd documents."""

from __future__ import annotations

import re

SPACE = r"[^\x20\x09-\x0D]+"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text: str | None) -> list[str]:
    return re.findall(SPACE, (text or "").translate(LOWER))


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    w = words(text)
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def groups(nodes, links) -> dict:
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def prose(seed: int, count: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    import random
    random.seed(seed)
    return ["".join(random.choice("abcdeinorst") for _ in range(random.randint(2, 8)))
            for _ in range(count)]


def odd_documents() -> list[tuple[int, str | None]]:
    """Copies, near copies with single words changed, nulls, blanks, short and repetitive texts."""
    base = prose(1, 300)
    rows = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(base).upper()), (4, None),
            (5, ""), (6, " \n\t "), (7, "one"), (8, "One"), (9, "two words"), (10, "la " * 400)]
    for k in range(30):
        changed = list(base)
        for place in range(k, 300, 90 - 2 * k):
            changed[place] = f"w{k}x{place}"
        rows.append((20 + k, " ".join(changed)))
    return rows + [(100 + k, " ".join(prose(50 + k, 80))) for k in range(10)]
