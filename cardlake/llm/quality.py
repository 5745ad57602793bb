"""Score the quality of documents from their lines.

A linear-chain conditional random field labels every line good or bad.  A
line's evidence is what it looks like (symbols, capitals, digits, repeated
words and lines) and what its neighbours look like; a transition weight lets
labels persist from line to line.  Forward and backward sums give each line's
probability of being good; their mean, weighted by length, is turned into the
document's score.

Only documents are labelled, so lines first take their document's label.  After
a first fit, lines of bad documents that look like good ones are relabelled and
the field is fitted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.words import find_words, in_slices

UPPER, DIGIT, MARK, SYMBOL = range(4)
CLASSES = np.full(256, 255, np.uint8)
for _kind, _characters in ((UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (DIGIT, b"0123456789"), (MARK, b".,;:'\"()-?"),
                           (SYMBOL, b"!#$%&*+/<=>@[\\]^_`{|}~")):
    CLASSES[list(_characters)] = _kind
FEATURES = 10
ACCEPTED = 0.7  # Documents that score less are rejected.


class Lines(NamedTuple):
    """``x``: one row of features per line; ``weight``: its length; lines of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    x: np.ndarray
    weight: np.ndarray
    first: np.ndarray


def line_features(texts: list[str]) -> Lines:
    """Features of every line of every text; a text without words has one empty line."""
    words = find_words(texts)
    data = words.data
    line_end = np.flatnonzero(data == 10)
    line_start = np.concatenate(([0], line_end[:-1] + 1))
    kind = CLASSES[data]
    chars = np.stack([np.add.reduceat((kind == k).astype(np.int32), line_start) for k in range(4)], 1)
    word_line = np.searchsorted(line_end, words.start)
    n_words = np.bincount(word_line, minlength=len(line_end))
    letters = np.bincount(word_line, words.end - words.start, len(line_end))
    same = np.zeros(len(words.start), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (word_line[1:] == word_line[:-1])
    repeats = np.bincount(word_line, same, len(line_end))
    joined = np.bincount(word_line, words.end - words.start > 12, len(line_end))
    doc = np.searchsorted(words.text_end, line_end, "right")
    # A line repeats if its text has another with the same first and last word and length.
    ends = np.searchsorted(word_line, np.arange(len(line_end)), "right") - 1
    starts = np.searchsorted(word_line, np.arange(len(line_end)))
    keep = n_words > 0
    line_hash = np.zeros(len(line_end), np.uint64)
    line_hash[keep] = (words.hash[starts[keep]] * np.uint64(3) ^ words.hash[ends[keep]]) + letters[keep].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + doc[keep].astype(np.uint64)
    _, back, times = np.unique(line_hash, return_inverse=True, return_counts=True)
    # Blank lines say nothing, except where a text has no other.
    blank = np.bincount(doc[keep], minlength=len(texts)) == 0
    keep |= blank[doc] & (np.concatenate(([True], doc[1:] != doc[:-1])))
    size, n = np.maximum(letters, 1.0), np.maximum(n_words, 1)
    x = np.column_stack([
        np.ones(len(line_end)), chars[:, UPPER] / size, chars[:, DIGIT] / size, chars[:, MARK] / size, chars[:, SYMBOL] / size,
        np.minimum(chars[:, SYMBOL] / n, 3), repeats / n, np.log1p(n_words) / 5, np.minimum(letters / n, 40) / 10,
        (times[back] > 1) & (n_words > 0)])
    x[:, 8] += joined / n
    return Lines(x[keep], np.maximum(letters[keep], 1.0), np.concatenate(([0], np.cumsum(np.bincount(doc[keep], minlength=len(texts))))))


def with_neighbours(lines: Lines) -> np.ndarray:
    """Each line's features, then those of the line before and of the line after (0 at the ends of a text)."""
    x, first = lines.x, lines.first
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return np.hstack([x, before, after])


def chances(evidence: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line, and P(same label as the line before) (0 for first lines).

    ``evidence`` is the weight of good over bad, ``stay`` that of two equal
    labels in a row.  All chains are walked at the same time, longest first.
    """
    order = np.argsort(-np.diff(first), kind="stable")
    begin, length = first[:-1][order], np.diff(first)[order]
    alive = np.searchsorted(-length, -np.arange(length.max(initial=0)), "left")
    forward, backward = np.zeros_like(evidence), np.zeros_like(evidence)

    def passed(odds: np.ndarray) -> np.ndarray:
        """Log odds after one transition."""
        return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)

    for t in range(len(alive)):
        at = begin[:alive[t]] + t
        forward[at] = evidence[at] + (passed(forward[at - 1]) if t else 0)
    for t in range(1, len(alive)):
        at = (begin + length)[:alive[t]] - 1 - t
        backward[at] = passed(backward[at + 1] + evidence[at + 1])
    good = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
    same = np.zeros_like(evidence)
    later = np.setdiff1d(np.arange(len(evidence)), first[:-1])
    a, b = forward[later - 1], evidence[later] + backward[later]
    both, neither = np.logaddexp(a + b, 0) + stay, np.logaddexp(a, b)
    same[later] = 1 / (1 + np.exp(np.clip(neither - both, -500, 500)))
    return good, same


class Model(NamedTuple):
    weights: np.ndarray
    stay: float
    slope: float
    level: float

    def line_chances(self, lines: Lines) -> np.ndarray:
        return chances(with_neighbours(lines) @ self.weights, lines.first, self.stay)[0]

    def scores(self, texts: list[str]) -> np.ndarray:
        lines = line_features(texts)
        return 1 / (1 + np.exp(-(self.slope * mean_chance(self.line_chances(lines), lines) + self.level)))


def mean_chance(good: np.ndarray, lines: Lines) -> np.ndarray:
    """The mean over a text's lines, weighted by length."""
    starts = lines.first[:-1]
    return np.add.reduceat(good * lines.weight, starts) / np.add.reduceat(lines.weight, starts)


def fit_field(x: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 250) -> tuple[np.ndarray, float]:
    """Maximise the likelihood of the line labels by gradient steps of adaptive size (Adam)."""
    later = np.setdiff1d(np.arange(len(x)), first[:-1])
    agreed = np.mean(labels[later] == labels[later - 1]) if len(later) else 0.0
    # Good and bad lines weigh the same, or the rarer would hardly count.
    share = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) / len(x)
    theta, m, v = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        good, same = chances(x @ theta[:-1], first, theta[-1])
        slope = np.append(x.T @ ((labels - good) * share), agreed - (same[later].mean() if len(later) else 0.0)) - 1e-4 * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        theta = theta + 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit(texts: list[str], labels: list[int]) -> Model:
    """Fit the field and the document score to labelled texts; both labels must occur."""
    # Slice by slice, so that arrays over all characters are never held at once.
    parts, y = [line_features(texts[s]) for s in in_slices(texts)], np.array(labels, float)
    counts = np.concatenate([np.diff(part.first) for part in parts])
    lines = Lines(np.vstack([part.x for part in parts]), np.concatenate([part.weight for part in parts]), np.concatenate(([0], np.cumsum(counts))))
    x, per_line = with_neighbours(lines), np.repeat(y, np.diff(lines.first))
    alone = x[:, :FEATURES]
    # A first look at each line by itself tells the bad lines of bad documents from the others.
    single, _ = fit_field(alone, np.arange(len(x) + 1), per_line)
    weights, stay = fit_field(x, lines.first, np.where(alone @ single > 0, 1.0, per_line))
    mean = mean_chance(chances(x @ weights, lines.first, stay)[0], lines)
    z, beta = np.column_stack([mean, np.ones(len(mean))]), np.zeros(2)
    for _ in range(50):  # Newton's method, with a small penalty that keeps it finite.
        p = 1 / (1 + np.exp(-z @ beta))
        beta += np.linalg.solve((z.T * (p * (1 - p))) @ z + 1e-2 * np.eye(2), z.T @ (y - p) - 1e-2 * beta)
    return Model(weights, stay, *beta.tolist())


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, by a checksum of their id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_quality(docs: DataFrame, labels: DataFrame, most_documents: int = 5000) -> Model:
    """Learn from at most ``most_documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are left out.
    Where only one kind is known, every document scores like that kind; where none is, like a good one.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    if rows["quality"].nunique() < 2:
        return Model(np.zeros(3 * FEATURES), 0.0, 0.0, -40.0 if (rows["quality"] == 0).any() else 40.0)
    return fit(rows["text"].tolist(), rows["quality"].tolist())


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1 (in place of any it has); a null text counts as empty."""
    docs = docs.drop("quality_score")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            yield batch.assign(quality_score=np.concatenate([np.zeros(0), *(model.scores(texts[s]) for s in in_slices(texts))]))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInPandas(score, f"{fields}, quality_score double")
