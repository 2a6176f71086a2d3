"""Finds stretches of text in which a few words repeat over and over, and drops the repeats.

A run is a stretch of words with a smallest period: words one period apart are
the same, and no neighbouring word continues it. Generated or scraped text holds
many such loops. Runs that hold their period at least four times, and at least
six words, are reported.

Periods are found by matching a text with itself. Words are cut into dyadic
blocks: for each power of two, blocks of that many words, each half a block
further on. A block that lies in a run and is no shorter than its period occurs
again exactly one period later, and the occurrences go on in that step. The next
one is looked up in the neighbouring window by a range successor query: a suffix
array holds all occurrences of a block side by side, and a wavelet tree over it
gives the first of them behind the block. Only words that come again soon enough
are indexed at all, which in most text is hardly any.

Words are runs of characters other than space and the control characters 9 to 13,
compared as written. Texts of any length are handled whole, several short ones in
one index. Null and empty texts have no words and no runs. Rows without ``doc_id``
are left out; repeated rows each get a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timberline.llm import blocks

#: A run holds its period this often, and this many words, at least.
LEAST_REPEATS = 4
LEAST_WORDS = 6

RESULT = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def word_numbers(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words end to end, a number for each distinct word, and the number of words before each text."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words, owner = lists.flatten(), pc.list_parent_indices(lists)
    # Splitting leaves an empty word before leading and after trailing white space.
    full = pc.greater(pc.binary_length(words), 0)
    words, owner = words.filter(full), owner.filter(full).to_numpy()
    numbers = words.dictionary_encode().indices.to_numpy()
    return words, numbers.astype(np.int64), np.searchsorted(owner, np.arange(len(texts) + 1))


class WaveletTree:
    """Answers, for many stretches of an array at once, which is the smallest value from a bound on."""

    def __init__(self, values: np.ndarray):
        self.depth = max(1, int(len(values)).bit_length())
        self.levels = []
        for bit in range(self.depth - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            padded = np.zeros(-(-(len(values) + 1) // 64) * 64, bool)
            padded[: len(values)] = ones
            bits = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64))
            self.levels.append((bits, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(level: tuple, at: np.ndarray) -> np.ndarray:
        """Set bits before each place."""
        bits, before, _ = level
        inside = bits[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return before[at >> 6] + np.bitwise_count(inside)

    def _below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in each stretch are smaller than its bound."""
        count = np.zeros(len(low), np.int64)
        for bit, level in zip(range(self.depth - 1, -1, -1), self.levels, strict=True):
            left, right = self._ones(level, low), self._ones(level, high)
            up = (bound >> bit & 1).astype(bool)
            count += np.where(up, (high - right) - (low - left), 0)
            low, high = np.where(up, level[2] + left, low - left), np.where(up, level[2] + right, high - right)
        return count

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The smallest value not below ``bound`` in each stretch ``[low, high)``; -1 where there is none."""
        nth = self._below(low, high, bound)
        found, none = np.zeros(len(low), np.int64), nth >= high - low
        nth = np.where(none, 0, nth)
        for level in self.levels:
            left, right = self._ones(level, low), self._ones(level, high)
            zeros = (high - right) - (low - left)
            up = nth >= zeros
            found, nth = found << 1 | up, np.where(up, nth - zeros, nth)
            low, high = np.where(up, level[2] + left, low - left), np.where(up, level[2] + right, high - right)
        return np.where(none, -1, found)


def _again(numbers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Distance from each word to the next equal one of its text; a large number if there is none."""
    order = np.argsort(numbers, kind="stable")
    same = numbers[order[1:]] == numbers[order[:-1]]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    same &= text[order[1:]] == text[order[:-1]]
    out = np.full(len(numbers), np.iinfo(np.int64).max)
    out[order[:-1][same]] = np.diff(order)[same]
    return out


def _candidate_blocks(numbers: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each power of two, first words of the blocks whose words all come again within a block's length."""
    farthest = _again(numbers, offsets)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    found, size, longest = [], 1, int(np.diff(offsets).max(initial=0))
    while 2 * size <= max(longest, 2):
        first = np.arange(0, len(farthest), max(1, size // 2))
        first = first[farthest[first] <= size]
        found.append(first[first + size < ends[first]])
        farthest = np.maximum(farthest[:-size], farthest[size:]) if len(farthest) > size else farthest[:0]
        size *= 2
    while found and not len(found[-1]):
        found.pop()
    return found


def _next_occurrences(numbers: np.ndarray, offsets: np.ndarray, wanted: list[np.ndarray]) -> list[np.ndarray]:
    """Distance from each block to its next occurrence; 0 if that is farther away than the block is long."""
    # The index holds each block and the window behind it; a separator of its own ends each stretch.
    edges = np.zeros(len(numbers) + 1, np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    for level, first in enumerate(wanted):
        np.add.at(edges, first, 1)
        np.add.at(edges, np.minimum(first + (2 << level), ends[first]), -1)
    inside = np.cumsum(edges[:-1]) > 0
    places = np.flatnonzero(inside)
    new = np.append(True, (np.diff(places) > 1) | np.isin(places[1:], offsets))
    at = np.arange(len(places)) + np.cumsum(new)
    symbols = np.arange(len(places) + int(new.sum())) + numbers.max(initial=0) + 1
    symbols[at] = numbers[places]
    place_of = np.zeros(len(numbers), np.int64)
    place_of[places] = at

    spans = []
    order = np.argsort(symbols, kind="stable")
    key = symbols
    for level, first in enumerate(wanted):
        ranked = key[order]
        starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        group = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))
        rank, size = np.empty(len(order), np.int64), np.diff(np.append(starts, len(order)))
        rank[order] = group
        own = rank[place_of[first]]
        spans.append((starts[own], starts[own] + size[own]))
        if level + 1 < len(wanted):
            # Sorting by two halves of a block sorts by the whole; suffixes stay within their group.
            behind = np.zeros(len(rank), np.int64)
            behind[: -(1 << level)] = rank[1 << level :] + 1
            key = rank * (len(rank) + 1) + behind
            order = np.argsort(key, kind="stable")
    tree = WaveletTree(order)
    found = []
    for level, (first, (low, high)) in enumerate(zip(wanted, spans, strict=True)):
        here = place_of[first]
        step = tree.successor(low, high, here + 1) - here
        found.append(np.where((step > 0) & (step <= 1 << level), step, 0))
    return found


def _reach(numbers: np.ndarray, at: np.ndarray, period: np.ndarray, room: np.ndarray, way: int) -> np.ndarray:
    """How many words from ``at`` on, ``way`` by way, equal the word one period behind them; at most ``room``."""
    some = np.flatnonzero(room > 0)
    out = np.zeros(len(at), np.int64)
    if len(some):
        begin = np.append(0, np.cumsum(room[some]))
        step = np.arange(begin[-1]) - np.repeat(begin[:-1], room[some])
        place = np.repeat(at[some], room[some]) + way * step
        differs = numbers[place] != numbers[place - way * np.repeat(period[some], room[some])]
        step[~differs] = np.iinfo(np.int64).max
        out[some] = np.minimum(np.minimum.reduceat(step, begin[:-1]), room[some])
    return out


def find_runs(numbers: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs in texts given as word numbers, by start and then period."""
    wanted = _candidate_blocks(numbers, offsets)
    none = np.zeros(0, np.int64)
    if not wanted:
        return none, none, none
    steps = _next_occurrences(numbers, offsets, wanted)
    first, period = np.concatenate(wanted), np.concatenate(steps)
    end = first + period + np.concatenate([np.full(len(x), 1 << level) for level, x in enumerate(wanted)])
    first, end, period = first[period > 0], end[period > 0], period[period > 0]
    if not len(first):
        return none, none, none
    # Stretches of one period that share a period's length are one stretch.
    order = np.lexsort((first, period))
    first, end, period = first[order], end[order], period[order]
    group = period * (2 * len(numbers))
    upto = np.maximum.accumulate(group + end) - group
    new = np.append(True, (period[1:] != period[:-1]) | (first[1:] > upto[:-1] - period[1:]))
    at = np.flatnonzero(new)
    first, period, end = first[at], period[at], upto[np.append(at[1:], len(upto)) - 1]
    # Blocks leave less than a period to find on either side.
    hopeful = end - first + 2 * period >= LEAST_REPEATS * period
    first, end, period = first[hopeful], end[hopeful], period[hopeful]
    text = np.searchsorted(offsets, first, "right") - 1
    for scale in np.unique(np.frexp(period)[1]):
        of = np.flatnonzero(np.frexp(period)[1] == scale)
        a, b, p = first[of], end[of], period[of]
        end[of] += _reach(numbers, b, p, np.minimum(p, offsets[text[of] + 1] - b), 1)
        first[of] -= _reach(numbers, a - 1, p, np.minimum(p, a - offsets[text[of]]), -1)
    keep = end - first >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    runs = np.unique(np.stack([first[keep], period[keep], end[keep]], 1), axis=0)
    return runs[:, 0], runs[:, 2], runs[:, 1]


def _collapsed(table: pa.Table) -> pa.Table:
    """Runs and remaining text of each row."""
    texts = table["text"].combine_chunks()
    words, numbers, offsets = word_numbers(texts)
    start, end, period = find_runs(numbers, offsets)
    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, end, -1)
    keep = np.cumsum(edges[:-1]) == 0
    kept = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(keep))[offsets], words.filter(pa.array(keep)))
    runs = pa.StructArray.from_arrays(
        [pa.array(x) for x in (start - offsets[np.searchsorted(offsets, start, "right") - 1], end - start, period)],
        ["start", "length", "period"],
    )
    return pa.table(
        {
            "doc_id": table["doc_id"],
            "runs": pa.ListArray.from_arrays(np.searchsorted(start, offsets).astype(np.int32), runs),
            "collapsed": pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string()),
        }
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (by start, then period; places are word numbers) and ``collapsed``, the text without repeats.

    Of each run, ``collapsed`` keeps the first period unless another run drops it;
    its words are joined by single spaces.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks.cut(batches):
            yield from _collapsed(table).to_batches()

    return blocks.documents(docs).mapInArrow(rows, RESULT)


def strongest(runs: Column) -> Column:
    """The run that holds its period most often; of equal ones the first, then that with the shortest period."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    # Runs come by start and period, so an equal one never replaces an earlier one.
    return F.aggregate(runs, F.get(runs, 0), lambda best, run: F.when(more(run, best), run).otherwise(best))


def run_digests(found: DataFrame) -> DataFrame:
    """For each document its number of runs, its strongest one, and checksums of all runs and of the remaining text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = F.col("best")
    return found.withColumn("best", strongest(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
