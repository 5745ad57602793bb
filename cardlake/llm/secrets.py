"""Find passwords, keys and tokens in texts and take them out.

Known forms are found by pattern.  Beyond them, strings that follow a word such
as "auth" or "private" are measured for novelty: how many bytes a string adds to
a compressor that already knows the text around it and the identifiers common
in such places.  A string that the compressor cannot shorten is neither a name
nor a repetition, so it is reported under the kind ``novel``.

Positions count code points, the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import staged

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# In lower case; every text with an assignment holds one of the first group.
ASSIGNED = ("passw", "secret", "token", "api")
SENSITIVE = (*ASSIGNED, "auth", "bearer", "credential", "private", "signature", "_key", "-key", "pwd")
STRING = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
PART = re.compile(r"[A-Za-z0-9+/_-]{16,}")
REACH, AROUND = 48, 256  # Characters between a sensitive word and a string; characters known on each side.
PIECE, RECALL = 48, 8192  # Most bytes measured at once; bytes of the same string known before them.

SPANS = "array<struct<kind:string,start:int,end:int>>"
SCANNED = f"doc_id long, text_hash long, spans {SPANS}, candidates array<struct<start:int,end:int,value:string,around:string>>"


def known_forms(text: str, lower: str) -> list[tuple[str, int, int]]:
    """Spans by pattern, in order of start, then of kind."""
    found = []
    if any(word in lower for word in ASSIGNED):
        found += [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def surroundings(text: str, start: int, end: int) -> str:
    """The text around a string, with other copies of the string, or of its long parts, blanked out.

    A string may be quoted again with a name before it (``key=...``), so parts
    between ``=`` and ``.`` count as well.
    """
    value = text[start:end]
    # Reaches further than needed, so that copies across the border are seen whole.
    before, after = text[max(0, start - AROUND - len(value)):start], text[end:end + AROUND + len(value)]
    for part in {value, *PART.findall(value)}:
        copy = re.compile(rf"(?<![A-Za-z0-9+/_-]){re.escape(part)}(?![A-Za-z0-9+/_-])")
        before, after = copy.sub(" " * len(part), before), copy.sub(" " * len(part), after)
    return before[-AROUND:] + " " + after[:AROUND]


def near_sensitive_words(text: str, lower: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int, str, str]]:
    """Strings with letters and digits shortly after a sensitive word, outside the spans, with the text around them."""
    if not any(word in lower for word in SENSITIVE):
        return []
    out, k = [], 0
    for m in STRING.finditer(text):
        while k < len(spans) and spans[k][2] <= m.start():
            k += 1
        if any(start < m.end() and end > m.start() for _, start, end in spans[k:k + 3]):
            continue
        value, before = m[0], text[max(0, m.start() - REACH):m.start()].lower()
        if re.search("[0-9]", value) and re.search("[A-Za-z]", value) and any(w in before for w in SENSITIVE):
            out.append((m.start(), m.end(), value, surroundings(text, m.start(), m.end())))
    return out


def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"]):
            lower = text.lower()
            spans = known_forms(text, lower)
            rows.append((doc_id, text_hash, spans, near_sensitive_words(text, lower, spans)))
        yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "spans", "candidates"])


def novelty(value: str, around: str, identifiers: bytes) -> float:
    """Bytes that ``value`` adds per byte of its own, given what surrounds it and common identifiers.

    Long values are measured in pieces, each with the earlier ones known: in one
    piece, the compressor would also gain from a small alphabet, as that of
    base32, and long random keys would seem less new than short ones.
    """
    data, known, added = value.encode(), identifiers + around.encode(), 0
    count = -(-len(data) // PIECE)
    cuts = [len(data) * k // count for k in range(count + 1)]
    for start, end in zip(cuts, cuts[1:]):
        earlier = zstandard.ZstdCompressionDict(known + data[max(0, start - RECALL):start], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compressor = zstandard.ZstdCompressor(dict_data=earlier, level=9, write_content_size=False, write_dict_id=False)
        added += len(compressor.compress(data[start:end])) - len(compressor.compress(b""))
    return added / len(data)


def common_identifiers(scanned: DataFrame, most: int) -> bytes:
    """The ``most`` commonest words around candidates, the commonest last, where a compressor reaches them best."""
    words = (scanned.where(F.size("candidates") > 0).select(F.explode("candidates").alias("c"))
             .select(F.explode(F.array_distinct(F.regexp_extract_all("c.around", F.lit("[A-Za-z_]{3,40}"), F.lit(0)))).alias("word"))
             .groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect())
    return " ".join(r["word"] for r in reversed(words)).encode()


def find_secrets(docs: DataFrame, least_novelty: float = 0.8, identifiers: int = 4000) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash`` and ``spans``, an array of ``kind, start, end``.

    Spans are ordered by start, then by kind (``assign``, ``access``, ``hex``,
    ``novel``).  Spans of different patterns may overlap; those of the kind
    ``novel`` do not overlap others.  A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
                     .mapInPandas(scan, SCANNED), "secret-spans")
    known = common_identifiers(scanned, identifiers)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["spans"] = [
                sorted([(s["kind"], s["start"], s["end"]) for s in spans]
                       + [("novel", c["start"], c["end"]) for c in candidates if novelty(c["value"], c["around"], known) >= least_novelty],
                       key=lambda s: s[1])
                for spans, candidates in zip(batch["spans"], batch["candidates"])]
            yield batch[["doc_id", "text_hash", "spans"]]

    certain = scanned.where(F.size("candidates") == 0).drop("candidates")
    return certain.unionByName(scanned.where(F.size("candidates") > 0).mapInPandas(judge, f"doc_id long, text_hash long, spans {SPANS}"))


def mask_spans(text: str, spans: Iterable[tuple[int, int]], mask: str) -> str:
    """``text`` with ``mask`` in place of every span; spans come in order of start, and overlapping ones go as one."""
    out, at = [], 0
    for start, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; all rows and columns stay.

    ``n_chars``, where there is one, follows the new text.  Only documents with
    secrets take part in the join that brings spans to texts.
    """
    found = (find_secrets(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
             .select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else mask_spans(text, zip(a, b), mask) for text, a, b in zip(texts, starts, ends)], dtype=object)

    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_doc"]) & (F.xxhash64(docs["text"]) == found["_hash"]), "left")
    # Texts without secrets are not sent to Python.
    secret = F.when(F.col("_spans").isNotNull(), F.col("text"))
    out = joined.withColumn("text", F.coalesce(masked(secret, F.col("_spans.start"), F.col("_spans.end")), F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
