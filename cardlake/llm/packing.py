"""Pack documents into training sequences of a fixed length, in their order.

Documents are turned into token ids and laid end to end.  Where to cut this
stream into sequences is chosen by dynamic programming: every sequence costs
the padding it needs, a cut between sentences costs a little and one within a
sentence more, a cut between documents nothing.  The best previous cut for each
position is the least value in a sliding window, which a queue with rising
values gives in constant time.

Every read task packs its own documents, so no text is shuffled.  The stream is
planned in stretches of about a million tokens; what is left at the end of a
stretch becomes shorter sequences whose lengths are powers of two.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 1
SENTENCE_CUT, OTHER_CUT = 2, 8  # In tokens of padding.
NEAREST_CUTS = 64  # A cut is possible at least every so many tokens.
STRETCH = 1 << 20

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Encoder(dict):
    """Token ids of texts, as little-endian 32-bit numbers.

    The tokenizer never joins what lies on both sides of a space between two
    words, so texts are put together from remembered words.
    """

    most_words = 400_000

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks_file.splitlines() if line)}
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.ends_sentence = np.zeros(max(ranks.values()) + 1, bool)
        for token, rank in ranks.items():
            self.ends_sentence[rank] = b"\n" in token or token.endswith((b".", b"!", b"?"))

    def ids(self, text: str) -> bytes:
        return np.array(self.encode(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if word != word.strip() or not word:
            raise ValueError("white space beside a space")
        ids = self.ids(" " + word)
        if len(word) <= 40:
            self[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        if len(self) > self.most_words:
            self.clear()
        first, *rest = text.split(" ")
        try:
            return self.ids(first) + b"".join([self[word] for word in rest])
        except ValueError:
            # Runs of white space: cut only where one space stands between two other characters.
            return b"".join(self.ids(part) for part in regex.split(r"(?<=\S)(?= \S)", text))


@lru_cache(maxsize=2)
def encoder(ranks_file: bytes) -> Encoder:
    return Encoder(ranks_file)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Where to cut, from ``places`` (rising, at most ``length`` apart); the last cut begins the remainder.

    A sequence from one cut to the next costs its padding up to ``length`` plus
    the penalty of the later cut; the remainder costs nothing.
    """
    at, penalty = [0, *places.tolist()], [0, *penalties.tolist()]
    came, least = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + place, index), both rising
    for j in range(1, len(at)):
        place = at[j]
        while at[queue[0][1]] < place - length:
            queue.popleft()
        value, i = queue[0]
        came[j], least[j] = i, value + length - place + penalty[j]
        value = least[j] + place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    first = int(np.searchsorted(places, at[-1] - length)) + 1 if at[-1] > length else 0
    j = min(range(first, len(at)), key=least.__getitem__) if at[-1] > length else 0
    cuts = []
    while j:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


def sequence_starts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, length: int) -> np.ndarray:
    """The first token of every sequence of one stretch."""
    total = len(ids)
    usual = np.union1d(np.flatnonzero(ends_sentence[ids]) + 1, doc_ends)
    gaps = np.flatnonzero(np.diff(usual, prepend=0) > NEAREST_CUTS)
    more = [np.arange((usual[g - 1] if g else 0) + NEAREST_CUTS, usual[g], NEAREST_CUTS) for g in gaps]
    places = np.union1d(usual, np.concatenate(more)) if more else usual
    penalties = np.where(np.isin(places, doc_ends), 0, np.where(np.isin(places, usual), SENTENCE_CUT, OTHER_CUT))
    starts = [0, *(c for c in choose_cuts(places, penalties, length) if c < total)]
    left, at = total - starts[-1], starts[-1]
    while left & (left - 1) and left != length:
        part = 1 << (left.bit_length() - 1)
        at, left = at + part, left - part
        starts.append(at)
    return np.array(starts)


def pack_stretch(docs: list[tuple[int, bytes]], ends_sentence: np.ndarray, length: int, sequence: int) -> tuple[pd.DataFrame, int]:
    """The pieces of some documents, and how many sequences they fill."""
    data = b"".join(ids for _, ids in docs)
    doc_start = np.cumsum([0, *(len(ids) // 4 for _, ids in docs)])
    starts = sequence_starts(np.frombuffer(data, "<u4"), doc_start[1:], ends_sentence, length)
    piece = np.union1d(doc_start[:-1], starts)
    end = np.append(piece[1:], doc_start[-1])
    doc, seq = np.searchsorted(doc_start, piece, "right") - 1, np.searchsorted(starts, piece, "right") - 1
    return pd.DataFrame({
        "doc_id": np.array([d for d, _ in docs], np.int64)[doc], "start": piece - doc_start[doc], "length": end - piece,
        "ids": [data[4 * a:4 * b] for a, b in zip(piece.tolist(), end.tolist())], "doc_tokens": np.diff(doc_start)[doc],
        "sequence_id": sequence + seq, "offset": piece - starts[seq]}), len(starts)


def pack_documents(docs: DataFrame, ranks_path: str | None = None, length: int = 2048) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` tokens.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (tokens of the sequence before the piece).
    A document is its text's ids and one that marks its end; a null text counts
    as empty.  ``ranks_path`` names the tokenizer's rank file, by default the
    50,000-token byte-level one in the folder of ``TOKENIZER_DIR``.  Every id
    lies in exactly one piece; repeated rows are packed as often as they come.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks.value)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        waiting, tokens, sequence = [], 0, None
        for batch in batches:
            for part, doc_id, text in zip(batch["part"], batch["doc_id"], batch["text"]):
                # Tasks number their sequences in ranges of their own.
                sequence = int(part) << 36 if sequence is None else sequence
                ids = encode(text) + end
                waiting.append((doc_id, ids))
                tokens += len(ids) // 4
                if tokens >= STRETCH:
                    pieces, used = pack_stretch(waiting, encode.ends_sentence, length, sequence)
                    yield pieces
                    waiting, tokens, sequence = [], 0, sequence + used
        if waiting:
            yield pack_stretch(waiting, encode.ends_sentence, length, sequence)[0]

    return docs.select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text")).mapInPandas(pack, PIECES)
