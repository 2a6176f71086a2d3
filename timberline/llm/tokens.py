"""Token ids of many texts at once, by a byte-level BPE of the ``tokenizers`` library.

A byte-level BPE splits a text into short pieces (a word with the space before
it, a run of digits or of marks, white space) and encodes each piece by itself.
Most pieces of a block occur many times, so pieces are found with numpy over
code points and each distinct one is encoded once, by ``tiktoken``'s merge routine
with the vocabulary of the tokenizer's own file.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from tokenizers import Tokenizer

from timberline.llm.text import STEP, mix, powers

_REMEMBERED = 200_000
_SPACE, _LETTER, _NUMBER, _OTHER, _UNSEEN = range(5)
#: Code points of Unicode's White_Space property.
_SPACES = {*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
#: Endings that the split pattern takes off after an apostrophe, in its order.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


class BlockTokenizer:
    """Encodes lists of texts; the result is the same as the library's for each text alone."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        parts = json.loads(self.tokenizer.to_str())
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and parts["normalizer"] is None
            and not parts["model"].get("dropout")
        )
        self.kinds = np.full(0x110000, _UNSEEN, np.int8)
        self.known: dict[str, bytes] = {}
        ranks = _ranks(parts["model"], self.special) if self.by_piece else None
        self.by_piece = bool(ranks)
        if ranks:
            self.merge = tiktoken.Encoding("pieces", pat_str=".", mergeable_ranks=ranks, special_tokens={})._core_bpe

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids before each text."""
        plain = [self.by_piece and not any(x in text for x in self.special) for text in texts]
        ids, ends = self._by_piece([text if ok else "" for text, ok in zip(texts, plain, strict=True)])
        if not all(plain):
            found = np.split(ids, ends[1:-1])
            for i, ok in enumerate(plain):
                if not ok:
                    found[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
            ids, ends = np.concatenate(found), np.append(0, np.cumsum([len(x) for x in found]))
        return ids, ends

    def _kinds(self, points: np.ndarray) -> np.ndarray:
        kinds = self.kinds[points]
        if (kinds == _UNSEEN).any():
            for point in np.unique(points[kinds == _UNSEEN]).tolist():
                group = unicodedata.category(chr(point))[0]
                self.kinds[point] = (
                    _SPACE if point in _SPACES else {"L": _LETTER, "N": _NUMBER}.get(group, _OTHER)
                )
            kinds = self.kinds[points]
        return kinds

    def _starts(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Places where a piece begins."""
        kinds = self._kinds(points)
        edge = np.zeros(len(points) + 1, bool)
        edge[offsets] = True
        new = edge[:-1].copy()
        new[1:] |= kinds[1:] != kinds[:-1]
        # The last white space before a word stands alone, or joins the word if it is a plain space.
        word = np.flatnonzero(new & (kinds != _SPACE) & ~edge[:-1])
        word = word[kinds[word - 1] == _SPACE]
        new[word - 1] = True
        joined = word[points[word - 1] == 32]
        new[joined] = False
        # An apostrophe that begins a piece takes a short ending with it.
        marks = np.flatnonzero((points == 39) & new[: len(points)])
        marks = marks[marks + 1 < len(points)]
        marks = marks[(kinds[marks + 1] == _LETTER) & ~edge[marks + 1]]
        for at in marks.tolist():
            rest = "".join(map(chr, points[at + 1 : at + 3][: 1 if edge[min(at + 2, len(points))] else 2].tolist()))
            ending = next((x for x in _ENDINGS if rest.startswith(x)), None)
            if ending:
                new[at + 1] = False
                after = at + 1 + len(ending)
                if after < len(points):
                    new[after] = True
        return np.flatnonzero(new)

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece; those met first are remembered."""
        ids = self.known.get(piece)
        if ids is None:
            ids = array("I", self.merge.encode_single_piece(piece.encode())).tobytes()
            if len(self.known) < _REMEMBERED:
                self.known[piece] = ids
        return ids

    def _by_piece(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        whole = "".join(texts)
        offsets = np.append(0, np.cumsum([len(x) for x in texts])).astype(np.int64)
        if not whole:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        starts = self._starts(points, offsets)
        ends = np.append(starts[1:], len(points))
        pieces, first = pd.factorize(_span_hashes(points, starts, ends))
        at = np.empty(len(first), np.int64)
        at[pieces[::-1]] = np.arange(len(pieces))[::-1]
        found = [self._piece(whole[a:b]) for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), np.uint32)
        begin = np.cumsum(sizes) - sizes
        lengths = sizes[pieces]
        upto = np.append(0, np.cumsum(lengths))
        ids = flat[np.repeat(begin[pieces] - upto[:-1], lengths) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, offsets)]


def _span_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of code points; spans cover the points without gaps."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + STEP, "right")))
        a, b = starts[i], ends[j - 1]
        forward, inverse = powers(int(b - a))
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(points[a:b] * forward[: b - a], out=total[1:])
        out[i:j] = (total[ends[i:j] - a] - total[starts[i:j] - a]) * inverse[starts[i:j] - a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def _ranks(model: dict, special: list[str]) -> dict[bytes, int] | None:
    """The vocabulary as bytes, if each merge's result has the next id; else None.

    The files write a byte as a printable character: itself where it is one,
    otherwise the next free one from 256.
    """
    vocabulary = model["vocab"]
    merges = ["".join(x) if isinstance(x, list) else x.replace(" ", "") for x in model["merges"]]
    if any(vocabulary.get(x) != 256 + i for i, x in enumerate(merges)):
        return None
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    of = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(hidden)}
    return {bytes(of[c] for c in x): i for x, i in vocabulary.items() if x not in special}


@cache
def block_tokenizer(path: str) -> BlockTokenizer:
    """One tokenizer for each path and process."""
    return BlockTokenizer(path)
