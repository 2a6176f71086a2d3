"""Hidden Markov language model over the words of a corpus.

Latent states stand for kinds of text, such as languages. A word's probability
in a state is its share of the whole corpus (add-one counts over all training
tokens), tilted by how much likelier the word is in that state. The added one
is split like the whole corpus, so each state's probabilities sum to one, rare words
keep close to their corpus share, and unseen words have it.

Baum-Welch runs over all training documents: each block of documents sends its
expected counts by state for each of its words, these are added up by word across
blocks, and every block gets the sums of its own words for the next model. For training, a text is cut into runs of :data:`RUN` tokens.
Scores come from the scaled forward recursion over the whole text.

Tokens are the words with A-Z in lower case and one end token, so an empty or
null text has one token. Rows without ``doc_id`` are left out; repeated rows are
counted and scored each. A corpus without training rows gives every token the
probability of an unseen word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm import blocks, text

STATES = 8
RUN = 256
ROUNDS = 4
#: Text in one block. Every block is told the sums of all its words in each round, and larger blocks share more of them.
BLOCK_BYTES = 16 << 20
#: Tokens worked on at once.
PART_TOKENS = 1 << 19
END = np.uint64(0x5851F42D4C957F2D)
_FIRST = np.uint64(1 << 63)
#: Keys below this one are no words: blocks add up steps, first states and all tokens by state under them.
_WORDS_FROM = 1 << 16


@dataclass
class HiddenMarkov:
    """Start and step probabilities, and each word's likelihood ratio to its corpus share by state."""

    start: np.ndarray
    steps: np.ndarray
    ratios: np.ndarray


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Rows that training never sees: a seventh, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 7 == 2


def encode(table: pa.Table) -> dict[str, object]:
    """A block's distinct words, the number of each in training rows, and its texts as places in them."""
    words, offsets = text.word_hashes(*text.utf8(table["text"]))
    words = np.maximum(np.insert(words, offsets[1:], END), np.uint64(_WORDS_FROM))
    sizes = np.diff(offsets) + 1
    held = table["held_out"].to_numpy(zero_copy_only=False).astype(bool)
    codes, keys = pd.factorize(words)
    order = np.argsort(keys)
    rank = np.empty(len(keys), np.uint32)
    rank[order] = np.arange(len(keys), dtype=np.uint32)
    counts = np.bincount(codes[np.repeat(~held, sizes)], minlength=len(keys))
    return {
        "doc_ids": table["doc_id"].to_numpy(),
        "held": held,
        "sizes": sizes,
        "words": rank[codes],
        "keys": keys[order],
        "values": counts[order].astype(np.uint64),
        "distinct": len(keys),
        "train_tokens": int(counts.sum()),
    }


_FIELDS = (
    "doc_ids binary, held binary, sizes binary, words binary, keys binary, values binary, distinct long, train_tokens long"
)


def _sum_for_all(group: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The total of each entry's key; the first entry of a key is marked in the top bit."""
    totals = np.zeros(len(first), np.uint64)
    np.add.at(totals, group, values)
    found = totals[group]
    found[first] |= _FIRST
    return found


def _row(states: int) -> np.dtype:
    """One number for each state."""
    return np.dtype((np.float32, (states,)))


def _sum_states(group: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The total of each entry's key by state."""
    totals = [np.bincount(group, column, len(first)).astype(np.float32) for column in values.T]
    return np.stack(totals, 1)[group]


def _parts(sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Texts of about :data:`PART_TOKENS` in all, and their tokens."""
    ends = np.append(0, np.cumsum(sizes))
    edges = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], PART_TOKENS)), len(sizes)))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        yield slice(a, b), slice(int(ends[a]), int(ends[b]))


def _runs(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of at most ``longest`` tokens begin, and their lengths, longest first."""
    count = -(-sizes // longest)
    begin = np.repeat(np.cumsum(sizes) - sizes, count)
    nth = np.arange(len(begin)) - np.repeat(np.cumsum(count) - count, count)
    lengths = np.minimum(np.repeat(sizes, count) - nth * longest, longest)
    order = np.argsort(-lengths, kind="stable")
    return (begin + nth * longest)[order], lengths[order]


def _by_step(groups: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All first tokens, then all second ones and so on, and where each step begins."""
    active = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), "left")
    edges = np.append(0, np.cumsum(active))
    nth = np.arange(edges[-1]) - np.repeat(edges[:-1], active)
    return groups[begin[nth] + np.repeat(np.arange(len(active)), active)], edges


def expected_counts(model: HiddenMarkov, groups: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Baum-Welch counts by state: rows for steps from each state, for first states, for all tokens, and for each word."""
    begin, lengths = _runs(sizes, RUN)
    groups, edges = _by_step(groups, begin, lengths)
    states = len(model.start)
    ahead, scale = np.empty((len(groups), states), np.float32), np.empty((len(groups), 1), np.float32)
    for t, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        now = ahead[a:b]
        np.take(model.ratios, groups[a:b], axis=0, out=now)
        now *= ahead[edges[t - 1] : edges[t - 1] + b - a] @ model.steps if t else model.start
        np.matmul(now, np.ones((states, 1), np.float32), out=scale[a:b])
        now /= scale[a:b]
    moves = np.zeros((states, states), np.float32)
    behind = np.ones((len(begin), states), np.float32)
    for t in range(len(edges) - 2, 0, -1):
        a, b, before = edges[t], edges[t + 1], ahead[edges[t - 1] : edges[t - 1] + edges[t + 1] - edges[t]]
        arrive = model.ratios[groups[a:b]]
        arrive *= behind[: b - a]
        arrive /= scale[a:b]
        moves += before.T @ arrive
        np.matmul(arrive, model.steps.T, out=behind[: b - a])
        before *= behind[: b - a]
    # ahead now holds each token's state probabilities.
    by_word = np.stack([np.bincount(groups, ahead[:, s], len(model.ratios)) for s in range(states)], 1)
    return np.vstack([moves * model.steps, ahead[: len(begin)].sum(0), by_word.sum(0), by_word]).astype(np.float32)


def first_model(keys: np.ndarray, states: int) -> HiddenMarkov:
    """Where training starts: every word leans a little to some states, by its hash."""
    draws = np.stack([text.mix(keys, 5 + s) >> np.uint64(11) for s in range(states)], 1) / 2.0**53
    steps = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return HiddenMarkov(np.full(states, 1 / states), steps, np.exp(draws - 0.5))


def next_model(sums: np.ndarray, totals: np.ndarray) -> HiddenMarkov:
    """The model for a block's words, from the corpus's expected counts and the words' corpus counts."""
    states = sums.shape[1]
    sums = sums.astype(np.float64)
    moves, first, tokens, by_word = sums[:states] + 1, sums[states] + 1, sums[states + 1] + 1e-3, sums[states + 2 :]
    share = tokens / tokens.sum()
    ratios = (by_word + share) / (totals[:, None] + 1.0) / share
    return HiddenMarkov(first / first.sum(), moves / moves.sum(1, keepdims=True), ratios)


def train(counted: blocks.Parts, buckets: int, states: int = STATES, rounds: int = ROUNDS) -> blocks.Parts:
    """Expected counts of each block's words after ``rounds`` passes over all training documents."""
    kind, schema = _row(states), "block long, keys binary, values binary"

    def expected(cells: dict, model: HiddenMarkov) -> pa.Table:
        model = HiddenMarkov(*(np.ascontiguousarray(x, np.float32) for x in (model.start, model.steps, model.ratios)))
        sizes, keep = blocks.unpacked(cells["sizes"], np.int64), ~blocks.unpacked(cells["held"], bool)
        keys = blocks.unpacked(cells["keys"], np.uint64)
        found = np.zeros((states + 2 + len(keys), states), np.float32)
        if keep.any():
            words, sizes = blocks.unpacked(cells["words"], np.uint32)[np.repeat(keep, sizes)], sizes[keep]
            for texts, tokens in _parts(sizes):
                found += expected_counts(model, words[tokens], sizes[texts])
        keys = np.concatenate([np.arange(states + 2, dtype=np.uint64), keys])
        return pa.table({"block": pa.array([cells["block"].as_py()], pa.int64()), "keys": blocks.packed(keys), "values": blocks.packed(found)})

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cells = {name: batch[name][i] for name in batch.schema.names}
                yield from expected(cells, first_model(blocks.unpacked(cells["keys"], np.uint64), states)).to_batches()

    def go_on(cells: dict, sums: np.ndarray) -> pa.Table:
        return expected(cells, next_model(sums, blocks.unpacked(cells["totals"], np.uint64)))

    def ask(found: Iterable[DataFrame]) -> blocks.Parts:
        return blocks.ask_in_parts(found, _sum_states, kind, buckets, counted.spark, "language-model-states")

    columns = ("block", "held", "sizes", "words", "keys", "totals")
    sums = ask(texts.select(*columns).mapInArrow(begin, schema) for texts in [counted.table()])
    for _ in range(rounds - 1):
        # Only this round needs the sums of the one before.
        pairs = zip(sums.used_up(), counted.each(), strict=True)
        sums = ask(blocks.with_answers(texts.select(*columns), known, go_on, kind, schema) for known, texts in pairs)
    return sums


def log10_likelihood(model: HiddenMarkov, groups: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log10 of each text's likelihood ratio to the corpus shares, by the scaled forward recursion."""
    order = np.argsort(-sizes, kind="stable")
    begin, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
    groups, edges = _by_step(groups, begin, lengths)
    out, now = np.zeros(len(sizes)), np.broadcast_to(model.start, (len(sizes), len(model.start)))
    ones = np.ones(len(model.start))
    for t, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
        now = (now[: b - a] @ model.steps if t else now) * model.ratios[groups[a:b]]
        total = now @ ones
        out[: b - a] += np.log10(total)
        now /= total[:, None]
    found = np.empty(len(sizes))
    found[order] = out
    return found


def score(docs: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Learn from rows that aren't held out, then score every document."""
    spark = docs.sparkSession
    numbered = blocks.documents(docs, held_out().alias("held_out"))
    encoded = blocks.stored_in_parts(spark, [blocks.per_block(numbered, encode, _FIELDS, BLOCK_BYTES)], "block", "language-model")
    sums = encoded.table().agg(F.sum("distinct"), F.sum("train_tokens")).first()
    tokens = int(sums[1] or 0)
    buckets = blocks.buckets_for(int(sums[0] or 0))
    answers = blocks.ask_in_parts([encoded.table()], _sum_for_all, np.uint64, buckets, spark, "language-model-totals")

    def count(cells: dict, totals: np.ndarray) -> pa.Table:
        new = int(((totals & _FIRST > 0) & (totals & ~_FIRST > 0)).sum())
        kept = {name: pa.array([cell.as_py()], cell.type) for name, cell in cells.items()}
        return pa.table(kept | {"totals": blocks.packed(totals & ~_FIRST), "new": blocks.packed(new)})

    fields = "block long, doc_ids binary, held binary, sizes binary, words binary, keys binary, totals binary, new long"
    columns = ("block", "doc_ids", "held", "sizes", "words", "keys")
    # What was encoded is held by this table too.
    counted = blocks.stored_in_parts(
        spark,
        (
            blocks.with_answers(texts.select(*columns), totals, count, np.uint64, fields)
            for totals, texts in zip(answers.used_up(), encoded.used_up(), strict=True)
        ),
        "block",
        "language-model-counts",
    )
    width = tokens + blocks.total(counted.table(), "new") + 1

    def finish(cells: dict, found: np.ndarray) -> pa.Table:
        words, sizes = blocks.unpacked(cells["words"], np.uint32), blocks.unpacked(cells["sizes"], np.int64)
        totals = blocks.unpacked(cells["totals"], np.uint64)
        starts = np.cumsum(sizes) - sizes
        base = np.add.reduceat(np.log10((totals + 1.0) / width)[words], starts)
        model = next_model(found, totals)
        above = [log10_likelihood(model, words[tokens], sizes[texts]) for texts, tokens in _parts(sizes)]
        return pa.table(
            {
                "doc_id": blocks.unpacked(cells["doc_ids"], np.int64),
                "held_out": blocks.unpacked(cells["held"], bool),
                "n_tokens": sizes,
                "n_known": np.add.reduceat((totals > 0)[words].astype(np.int64), starts),
                "train_tokens": np.full(len(sizes), tokens),
                "base_score": base,
                "score": base + np.concatenate(above),
            }
        )

    fields = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    model = train(counted, buckets, states, rounds)
    scored = (
        blocks.with_answers(texts.select(*columns, "totals"), known, finish, _row(states), fields)
        for known, texts in zip(model.used_up(), counted.used_up(), strict=True)
    )
    return blocks.stored_in_parts(spark, scored, "doc_id", "language-model-scores").table()


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under the corpus shares and under the hidden Markov model."""
    return score(blocks.read(spark, tables_dir, "documents"))
