"""Toxicity classifier that compares how well two dictionaries compress a text.

One zstandard dictionary is trained on ordinary text, another on toxic text: it is made
of the words that tell toxic texts apart. Each short window of a text is compressed twice, with
the ordinary dictionary alone and with the toxic one in front of it. Common words
cost the same both times, so a window that gets shorter by the toxic dictionary
holds toxic phrases. How many bytes must be gained, and how often, is calibrated on
labelled texts that neither dictionary has seen.

Texts are read whole, with A-Z in lower case and white space as single spaces. Null
and empty texts have no windows and get the score of texts without any gain. Rows
without ``doc_id`` are left out; repeated rows are scored each. Without usable labels
of both kinds every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timberline.llm import blocks, text

#: Labelled texts of each kind that a fit uses at most, by a hash of their id, and their bytes.
FIT_ROWS = 4_000
FIT_BYTES = 48 << 20

WINDOW_WORDS = 16
#: Bytes of text split into words at once.
PIECE_BYTES = 1 << 20
ORDINARY_BYTES = 112 << 10
TOXIC_BYTES = 4 << 10
LEVEL = 9
#: Largest gains of a text that its score is made of, and the gain beyond which more says no more.
TOP_GAINS = 3
MOST_GAIN = 12


def words(body: str | None) -> Iterator[list[bytes]]:
    """Words of a text, a piece at a time."""
    data = (body or "").encode()
    at = 0
    while at < len(data):
        end = at + PIECE_BYTES
        while end < len(data) and data[end] not in b" \t\n\v\f\r":
            end += 1
        yield data[at:end].lower().split()
        at = end


def windows(body: str | None) -> set[bytes]:
    """The distinct windows of a text."""
    return {
        b" %b " % b" ".join(piece[i : i + WINDOW_WORDS]) for piece in words(body) for i in range(0, len(piece), WINDOW_WORDS)
    }


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries, and the score for each sum of a text's largest gains."""

    ordinary: bytes
    toxic: bytes
    scores: tuple[float, ...]

    def score(self, gains: np.ndarray) -> np.ndarray:
        """Probability that texts with these sums of gains are toxic."""
        return np.array(self.scores)[gains]


@cache
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """One compressor for each dictionary and process."""
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False)


def gains(texts: Iterable[str | None], ordinary: bytes, toxic: bytes) -> np.ndarray:
    """For each text, the bytes that the toxic dictionary saves in the windows where it saves most."""
    plain, both = _compressor(ordinary), _compressor(toxic + ordinary)
    known: dict[bytes, int] = {}
    out = []
    for body in texts:
        own = []
        for window in windows(body):
            gain = known.get(window)
            if gain is None:
                gain = known[window] = min(MOST_GAIN, max(0, len(plain.compress(window)) - len(both.compress(window))))
            own.append(gain)
        out.append(sum(sorted(own)[-TOP_GAINS:]))
    return np.array(out, np.int64)


def _without_copies(texts: list[str]) -> np.ndarray:
    """Which texts are no near copy of an earlier one: copies would make their words look common."""
    hashes, offsets = text.word_hashes(*text.utf8(pa.array(texts, pa.large_string())))
    runs, starts = text.shingle_hashes(hashes, offsets, 5)
    seen: set[int] = set()
    keep = np.ones(len(texts), bool)
    for i in range(len(texts)):
        own = runs[starts[i] : starts[i + 1]]
        least = {int(text.mix(own, seed).min()) for seed in range(4)} if len(own) else set()
        keep[i] = not least & seen
        seen |= least
    return keep


def _telling(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Words that far more toxic texts hold than ordinary text lets expect, the most telling first.

    A text counts half for each word already chosen from it, so a word must tell
    something new: of words that always come together, few are chosen.
    """
    holders, common = Counter(), Counter()
    for counts, texts in ((holders, toxic), (common, ordinary)):
        for body in texts:
            counts.update({word for piece in words(body) for word in piece})
    share = lambda word: (common[word] + 1) / (len(ordinary) + 1)
    # Six standard deviations, as very many words are looked at.
    telling = lambda found, expected: (found >= 3) & (found - expected > 6 * expected**0.5)
    names = sorted(word for word, n in holders.items() if telling(n, len(toxic) * share(word)))
    place = {word: i for i, word in enumerate(names)}
    holds = np.zeros((len(toxic), len(names)), bool)
    for i, body in enumerate(toxic):
        holds[i, [place[word] for piece in words(body) for word in piece if word in place]] = True
    shares = np.array([share(word) for word in names])
    weight, left, chosen = np.ones(len(toxic)), np.ones(len(names), bool), []
    while left.any():
        found, expected = weight @ holds, shares * weight.sum()
        surprise = np.where(left & telling(found, expected), (found - expected) / np.sqrt(expected), 0)
        best = int(surprise.argmax())
        if not surprise[best]:
            break
        chosen.append(names[best])
        left[best] = False
        weight[holds[:, best]] /= 2
    return chosen


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; samples too few to train on are kept as they are."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]


def _rising(right: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Shares of ``right`` in ``total`` that never fall, pooling neighbours where they would."""
    pools: list[list[float]] = []
    for a, b in zip(right, total, strict=True):
        pools.append([a, b, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last, strict=True)]
    return np.concatenate([np.full(int(n), a / b) for a, b, n in pools])


def fit(texts: list[str], labels: np.ndarray, weights: np.ndarray) -> CompressionModel | None:
    """Train both dictionaries on two thirds of the texts and calibrate on the others.

    ``weights`` say how many labelled texts each one stands for. Without texts of both kinds there is no model.
    """
    own = _without_copies(texts)
    texts, labels, weights = [x for x, keep in zip(texts, own, strict=True) if keep], labels[own], weights[own]
    train = np.arange(len(texts)) % 3 > 0
    toxic, ordinary = ([texts[i] for i in np.flatnonzero(train & (labels == kind))] for kind in (1, 0))
    if not toxic or not ordinary:
        return None
    common = _dictionary([window for body in ordinary for window in sorted(windows(body))], ORDINARY_BYTES)
    # A dictionary's end is the cheapest to refer to, so the most telling words stand there.
    telling = b"".join(b" %b " % word for word in reversed(_telling(toxic, ordinary)))[-TOXIC_BYTES:]
    rest = np.flatnonzero(~train)
    found = gains([texts[i] for i in rest], common, telling)
    size = TOP_GAINS * MOST_GAIN + 1
    total = np.bincount(found, weights[rest], size)
    right = np.bincount(found, weights[rest] * labels[rest], size)
    # One average text, spread over all sums, gives a share to those that no text has.
    share = weights[labels == 1].sum() / weights.sum()
    return CompressionModel(common, telling, tuple(_rising(right + share / size, total + 1 / size).tolist()))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Rows whose labels a fit never sees: a third, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame, most_rows: int = FIT_ROWS, most_bytes: int = FIT_BYTES) -> CompressionModel | None:
    """Fit on at most ``most_rows`` labelled documents of each kind that aren't held out, and at most ``most_bytes`` of text."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")
    )
    counts = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    hashed = usable.withColumn("hash", F.xxhash64("doc_id"))
    first = lambda kind: hashed.where(F.col("toxic") == kind).orderBy("hash", "doc_id").limit(most_rows)
    joined = blocks.documents(docs).join(F.broadcast(first(0).union(first(1))), "doc_id")
    # The sample has a bounded number of rows, so that their bytes can be added up in one order.
    sizes = joined.select("doc_id", "hash", F.octet_length("text").alias("bytes"))
    upto = F.sum("bytes").over(Window.orderBy("hash", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    chosen = sizes.withColumn("upto", upto).where(F.col("upto") <= most_bytes).select("doc_id").distinct()
    rows = joined.join(F.broadcast(chosen), "doc_id").select("hash", "toxic", "doc_id", "text").collect()
    rows.sort(key=lambda row: (row["hash"], row["doc_id"], row["toxic"], row["text"]))
    kinds = np.array([row["toxic"] for row in rows], np.int64)
    each = np.bincount(kinds, minlength=2)
    weights = np.array([counts[kind] / each[kind] for kind in kinds.tolist()], np.float64)
    return fit([row["text"] for row in rows], kinds, weights)


def score(docs: DataFrame, model: CompressionModel | None) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    if model is None:
        return blocks.documents(docs).select("doc_id", F.lit(0.5).alias("score"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks.cut(batches):
            made = model.score(gains((x.as_py() for x in table["text"]), model.ordinary, model.toxic))
            yield from pa.table({"doc_id": table["doc_id"], "score": pa.array(made)}).to_batches()

    return blocks.documents(docs).mapInArrow(rows, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; 1 is predicted from a score of 0.7."""
    docs = blocks.read(spark, tables_dir, "documents")
    model = fit_on_labels(docs, blocks.read(spark, tables_dir, "labels"))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
