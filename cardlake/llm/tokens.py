"""Count the tokens a unigram tokenizer would make, without making them.

A unigram tokenizer cuts a text into the pieces of its vocabulary whose scores
add up to the most.  An Aho-Corasick automaton lists every piece that occurs in
a word, in order of its end and from long to short; dynamic programming over
the ends keeps the best score and the number of pieces that reach it.  Of equal
scores the piece that starts first wins, as in the tokenizer.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # Stands for a space in vocabularies.
UNKNOWN = 10.0  # An unknown character scores so much less than the worst piece.


class Counter(dict):
    """Remembers how many tokens words take; ``counter(text)`` gives a text's tokens."""

    most_words = 400_000

    def __init__(self, pieces: tuple[tuple[str, float], ...], bytes_for_unknown: bool):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN
        self.bytes_for_unknown = bytes_for_unknown
        # Words can be counted one by one unless a piece reaches from one into the next.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+").findall

    def __missing__(self, word: str) -> int:
        n = len(word)
        best, count = [0.0] + [-math.inf] * n, [0] * (n + 1)
        unknown = [False] * (n + 1)
        done, single = 0, False

        def close(end: int, single: bool) -> None:
            """All pieces that end here are known; the last character may also be unknown."""
            if not single and best[end - 1] + self.unknown > best[end]:
                best[end], unknown[end] = best[end - 1] + self.unknown, True
                size = len(word[end - 1].encode("utf-8", "replace")) if self.bytes_for_unknown else int(not unknown[end - 1])
                count[end] = count[end - 1] + size

        for last, (length, score) in self.automaton.iter(word):
            while done < last:
                done += 1
                close(done, single)
                single = False
            end = last + 1
            single = single or length == 1
            if best[end - length] + score > best[end]:
                best[end], count[end] = best[end - length] + score, count[end - length] + 1
        while done < n:
            done += 1
            close(done, single)
            single = False
        if n <= 40:
            self[word] = count[n]
        return count[n]

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        if len(self) > self.most_words:
            self.clear()
        return sum([self[word] for word in self.words(SPACE + text.replace(" ", SPACE))])


@lru_cache(maxsize=2)
def counter(pieces: tuple[tuple[str, float], ...], bytes_for_unknown: bool) -> Counter:
    return Counter(pieces, bytes_for_unknown)


def unigram_pieces(model: bytes) -> tuple[tuple[tuple[str, float], ...], bool]:
    """Pieces with scores from a SentencePiece file, and whether unknown characters become bytes.

    Files of merge rules hold ranks instead of scores.  Their pieces are scored
    by Zipf's law: the probability of a piece is in inverse proportion to its rank.
    """
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    normal = [i for i in range(len(sp)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    ranked = any(sp.get_score(i) < -1000 for i in normal)
    whole = math.log(sum(1 / r for r in range(1, len(normal) + 1)))
    return tuple((sp.id_to_piece(i), -math.log(r) - whole if ranked else sp.get_score(i)) for r, i in enumerate(normal, 1)), any(
        sp.is_byte(i) for i in range(len(sp)))


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` for every row; a null or empty text has none.

    ``model_path`` names a SentencePiece file, by default the 32,000-piece one in
    the folder of ``TOKENIZER_DIR``.  Texts are taken as they are, with a space
    put before them.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(unigram_pieces(f.read()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = counter(*vocabulary.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [tokens(text) for text in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        count, "doc_id long, n_tokens long")
