"""Find toxic words in documents and score whole documents by them.

A linear-chain conditional random field tags every word of a sentence as toxic
or not.  A word's evidence is how much more often labelled toxic documents hold
it, or another word with the same beginning, than clean ones do; the words
beside it count too, and a transition weight lets tags persist.  Forward and
backward sums give each word's probability of being toxic.  Their sum and their
maximum over a text give the document's score, and words more likely toxic than
not are reported with their places.

Only documents are labelled, so words with evidence first take their document's
label.  After a first fit, words of toxic documents that look clean are
relabelled and the field is fitted again.  A document that is learned from never
counts as evidence about its own words.

Sentences without any evidence hold no toxic words, and end the work on most
texts early.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.quality import chances
from cardlake.llm.words import Words, find_words, in_slices, mixed

# Letters stay, in lower case; sentence ends become line feeds, everything else becomes a space.
LETTERS = bytearray(0x20 if i < 0x80 else i for i in range(256))
for _letter in b"abcdefghijklmnopqrstuvwxyz":
    LETTERS[_letter] = LETTERS[_letter - 32] = _letter
for _end in b".!?\n":
    LETTERS[_end] = 0x0A
# Marks beyond ASCII, such as quotation marks and dashes, in UTF-8.
NARROW_MARKS, WIDE_MARKS = re.compile(rb"\xC2[\xA0-\xBF]"), re.compile(rb"\xE2[\x80\x81].", re.DOTALL)
BEGINNINGS = (4, 5, 6, 7, 8)  # Bytes of a word's beginning that count as evidence of their own.
WEAKEST = 2  # Less evidence than this is none.
LONGEST = 64  # Longer sentences are tagged in parts of so many words.
TOXIC = 0.5  # Documents that score at least this are predicted to be toxic.
SPANS = "array<struct<start:int,end:int>>"


def letter_words(texts: list[str]) -> Words:
    """The words of texts, as runs of letters in lower case; bytes keep their places."""
    def cleaned(text: str) -> str:
        data = text.encode("utf-8", "replace").translate(LETTERS)
        return WIDE_MARKS.sub(b"   ", NARROW_MARKS.sub(b"  ", data)).decode()

    return find_words(map(cleaned, texts))


def word_keys(words: Words) -> np.ndarray:
    """By word, one key for the whole word and one for each of its beginnings (0 where the word is no longer)."""
    length, out, packed = words.end - words.start, [words.hash], np.zeros(len(words.start), np.uint64)
    for i in range(max(BEGINNINGS)):
        at = np.minimum(words.start + i, len(words.data) - 1)
        packed = (packed << np.uint64(8)) | words.data[at]
        if i + 1 in BEGINNINGS:
            out.append(np.where(length > i + 1, mixed(packed ^ np.uint64((i + 1) << 56)), np.uint64(0)))
    return np.stack(out, 1)


class Evidence(NamedTuple):
    """For sorted ``keys``, how many of the learned toxic and clean documents hold them; ``ratio`` is toxic per clean document."""

    keys: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    ratio: float

    def levels(self, words: Words, labels: np.ndarray | None = None) -> np.ndarray:
        """By word, its strongest evidence, from ``WEAKEST`` to 15, or 0 for none.

        ``labels`` are those of the texts if they were learned from: each is then left out of the counts.
        """
        best = np.zeros(len(words.start), np.uint8)
        if not len(self.keys):
            return best
        own = 0 if labels is None else np.repeat(labels, np.diff(words.first))
        for key in word_keys(words).T:
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            toxic, clean = np.maximum(self.toxic[at] - own, 0), self.clean[at] - (0 if labels is None else 1 - own)
            clean = np.maximum(clean, 0)
            # One standard error less than the logarithm of the ratio, so that chance leaves little.
            level = 2 * (np.log((toxic + 0.5) / (clean * self.ratio + 0.5)) - np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)))
            found = (self.keys[at] == key) & (toxic > 1) & (level >= WEAKEST)
            best = np.maximum(best, np.where(found, np.clip(level, 0, 15), 0).astype(np.uint8))
        return best


class Chains(NamedTuple):
    """The sentences with evidence: ``word`` gives each link's word, ``first`` where each sentence starts, ``text`` its text."""

    word: np.ndarray
    first: np.ndarray
    text: np.ndarray


def suspicious(words: Words, levels: np.ndarray) -> Chains:
    if not levels.any():
        return Chains(np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64))
    sentence = np.searchsorted(np.flatnonzero(words.data == 0x0A), words.start)
    starts = np.flatnonzero(np.concatenate(([True], sentence[1:] != sentence[:-1])))
    place = np.arange(len(sentence)) - np.repeat(starts, np.diff(np.append(starts, len(sentence))))
    starts = np.flatnonzero(place % LONGEST == 0)
    length = np.diff(np.append(starts, len(sentence)))
    kept = np.maximum.reduceat(levels, starts) > 0
    word = np.flatnonzero(np.repeat(kept, length))
    return Chains(word, np.concatenate(([0], np.cumsum(length[kept]))), np.searchsorted(words.first, starts[kept], "right") - 1)


def link_features(levels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A constant, the word's evidence, whether there is any, and the evidence beside it in the sentence."""
    own = levels / 4
    before, after = np.concatenate(([0], own))[:-1], np.concatenate((own, [0]))[1:]
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return np.column_stack([np.ones(len(own)), own, own > 0, before, after])


class Field(NamedTuple):
    weights: np.ndarray
    stay: float

    def toxic(self, levels: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Every word's probability of being toxic."""
        return chances(link_features(levels, first) @ self.weights, first, self.stay)[0]


def fit_field(levels: np.ndarray, first: np.ndarray, tags: np.ndarray, steps: int = 100) -> Field:
    """Maximise the likelihood of the tags by gradient steps of adaptive size (Adam)."""
    x, later = link_features(levels, first), np.ones(len(levels), bool)
    later[first[:-1]] = False
    agreed = np.sum(tags[1:][later[1:]] == tags[:-1][later[1:]])
    theta, m, v = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        toxic, same = chances(x @ theta[:-1], first, theta[-1])
        slope = np.append(x.T @ (tags - toxic), agreed - same.sum()) / len(x) - 1e-4 * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        theta = theta + 0.2 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return Field(theta[:-1], float(theta[-1]))


def document_features(toxic: np.ndarray, text: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """By text: a constant, the expected number of toxic words, their share (both as logarithms) and the highest probability."""
    highest, expected = np.zeros(len(n_words)), np.bincount(text, toxic, len(n_words))
    np.maximum.at(highest, text, toxic)
    return np.column_stack([np.ones(len(n_words)), np.log1p(expected), np.log1p(1000 * expected / (n_words + 10)), highest])


class Model(NamedTuple):
    evidence: Evidence
    field: Field
    document: np.ndarray

    def tag(self, texts: list[str]) -> tuple[np.ndarray, list[list[dict[str, int]]]]:
        """The score of every text, and the places of its toxic words in code points."""
        words = letter_words(texts)
        levels = self.evidence.levels(words)
        chains = suspicious(words, levels)
        toxic = self.field.toxic(levels[chains.word], chains.first)
        text = np.repeat(chains.text, np.diff(chains.first))
        scores = 1 / (1 + np.exp(-document_features(toxic, text, np.diff(words.first)) @ self.document))
        spans: list[list[dict[str, int]]] = [[] for _ in texts]
        tagged = toxic >= 0.5
        for i in np.unique(text[tagged]).tolist():
            # Bytes that continue a character do not count.
            data = np.frombuffer(texts[i].encode("utf-8", "replace"), np.uint8)
            places = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            found, begin = chains.word[tagged & (text == i)], words.text_end[i] - len(data) - 1
            spans[i] = [{"start": a, "end": b} for a, b in zip(places[words.start[found] - begin].tolist(), places[words.end[found] - begin].tolist())]
        return scores, spans


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of their id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def count_keys(learned: DataFrame, most_keys: int) -> Evidence:
    """In how many toxic and clean documents each key stands; at most the ``most_keys`` most frequent in toxic ones are kept."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, labels = batch["text"].tolist(), batch["toxic"].to_numpy()
            for part in in_slices(texts):
                words = letter_words(texts[part])
                found = pd.DataFrame(word_keys(words)).assign(text=np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)))
                found = found.melt("text", value_name="key")[["text", "key"]].drop_duplicates()
                toxic = labels[part][found["text"]]
                yield (pd.DataFrame({"key": found["key"].astype("int64"), "toxic": toxic, "clean": 1 - toxic})
                       .groupby("key", as_index=False).sum())

    totals = learned.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    rows = (learned.select("text", "toxic").mapInPandas(count, "key long, toxic long, clean long")
            .groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where((F.col("key") != 0) & (F.col("toxic") > 1) & (F.col("toxic") >= (F.col("clean") - 1) * float(totals[1] / totals[0])))
            .orderBy(F.desc("toxic"), "key").limit(most_keys).toPandas())
    keys = rows["key"].to_numpy().astype(np.uint64)
    order = np.argsort(keys)
    return Evidence(keys[order], rows["toxic"].to_numpy()[order], rows["clean"].to_numpy()[order], float(totals[1] / totals[0]))


def learned_chains(learned: DataFrame, evidence: Evidence) -> pd.DataFrame:
    """By document its label, its number of ``words`` and, for its sentences with evidence, their ``lengths`` and the words' ``levels`` (one byte each)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, labels = batch["text"].tolist(), batch["toxic"].to_numpy()
            for part in in_slices(texts):
                words = letter_words(texts[part])
                levels = evidence.levels(words, labels[part])
                chains = suspicious(words, levels)
                found = np.split(levels[chains.word], chains.first[1:-1]) if len(chains.text) else []
                rows: list[list[np.ndarray]] = [[] for _ in texts[part]]
                for text, link in zip(chains.text.tolist(), found):
                    rows[text].append(link)
                yield pd.DataFrame({"toxic": labels[part], "lengths": [[len(x) for x in row] for row in rows],
                                    "levels": [b"".join(x.tobytes() for x in row) for row in rows], "words": np.diff(words.first)})

    return learned.select("text", "toxic").mapInPandas(read, "toxic int, lengths array<int>, levels binary, words long").toPandas()


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_documents: int = 2000, most_keys: int = 100_000) -> Model:
    """Learn from at most ``most_documents`` labelled documents of each kind, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 clean); null labels are
    left out.  Texts stay on the executors: only counts of keys and the evidence
    of suspicious sentences come to the driver.  Where only one kind is known,
    every document scores like that kind; where none is, like a clean one.
    """
    known = labels.where(~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents) for kind in (0, 1)]
    learned = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    kinds = {row["toxic"] for row in learned.select("toxic").distinct().collect()}
    if len(kinds) < 2:
        none = np.zeros(0, np.int64)
        return Model(Evidence(none.astype(np.uint64), none, none, 1.0), Field(np.zeros(5), 0.0), np.array([40.0 if kinds == {1} else -40.0, 0, 0, 0]))
    evidence = count_keys(learned, most_keys)
    rows = learned_chains(learned, evidence)
    rows = rows.sort_values(["toxic", "levels", "words"], ignore_index=True)  # The same order on every run.
    label, levels = rows["toxic"].to_numpy(), np.frombuffer(b"".join(rows["levels"]), np.uint8)
    first = np.concatenate(([0], np.cumsum(np.concatenate(rows["lengths"].tolist()).astype(np.int64))))
    document = np.repeat(np.arange(len(rows)), rows["levels"].map(len))
    tags = ((levels > 0) & (label[document] == 1)).astype(float)
    field = fit_field(levels, first, tags)
    field = fit_field(levels, first, tags * (field.toxic(levels, first) >= 0.5))
    z = document_features(field.toxic(levels, first), document, rows["words"].to_numpy())
    beta = np.zeros(z.shape[1])
    for _ in range(50):  # Newton's method, with a small penalty that keeps it finite.
        p = 1 / (1 + np.exp(-z @ beta))
        beta += np.linalg.solve((z.T * (p * (1 - p))) @ z + 1e-1 * np.eye(len(beta)), z.T @ (label - p) - 1e-1 * beta)
    return Model(evidence, field, beta)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxic_score`` from 0 to 1 and ``toxic_spans``, the places of toxic words (in place of any such columns).

    Places count code points, the end is exclusive.  A null text counts as
    empty; it has no spans and the score of a text without toxic words.
    """
    docs = docs.drop("toxic_score", "toxic_spans")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            found = [sent.value.tag(texts[part]) for part in in_slices(texts)]
            yield batch.assign(toxic_score=np.concatenate([np.zeros(0), *(scores for scores, _ in found)]),
                               toxic_spans=[span for _, spans in found for span in spans])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInPandas(score, f"{fields}, toxic_score double, toxic_spans {SPANS}")
