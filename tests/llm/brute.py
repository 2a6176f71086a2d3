"""Plain Python versions of what the text operators compute."""

from __future__ import annotations

import re

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(LOWER))


def shingles(text: str | None, size: int) -> set[tuple]:
    own = words(text)
    return {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()


def components(docs: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets, parent = {i: shingles(t, size) for i, t in docs.items()}, {i: i for i in docs}

    def find(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {i: find(i) for i in docs}


def unrepeated(docs: dict[int, str | None], match: int = 50) -> dict[int, tuple[bytes, list]]:
    first: dict[bytes, int] = {}
    out = {}
    for i in sorted(docs):
        data = (docs[i] or "").encode()
        gone = [False] * (len(data) + 1)
        for k in range(len(data) - match + 1):
            if first.setdefault(data[k : k + match], i) < i:
                gone[k : k + match] = [True] * match
        spans = []
        for k in range(len(data)):
            if gone[k]:
                if spans and spans[-1][1] == k:
                    spans[-1] = (spans[-1][0], k + 1)
                else:
                    spans.append((k, k + 1))
        out[i] = (bytes(c for c, g in zip(data, gone) if not g), spans)
    return out


def runs(words: list, repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every stretch that no neighbour extends."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(least, repeats * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())
