"""Find personal data: known forms by pattern, unknown ones by their context.

E-mail and IP addresses, card and phone numbers have a form that a pattern can
describe.  They serve as seeds: the words before them (a context such as
"call me at") tell where other identifiers stand.  Contexts and identifiers
form a graph whose scores are passed to and fro for a few rounds; a context in
which mostly known identifiers stand is trusted, and what else stands there is
reported too, under the kind ``context``.

Everything is DataFrame functions.  Positions count code points, the end is
exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import staged

# Patterns in the order in which spans are listed.  Each starts only where a run
# of its characters starts or the last match ended, so that long runs are read
# once; possessive quantifiers keep Java from backtracking or recursing.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "context")
# What may be an identifier: groups of digits with single spaces or brackets between them, seven digits at
# least, or a run of these characters with an @ or at least four digits.
IDENTIFIER = (r"(?<![A-Za-z0-9._%+@#/-])(?:(?=[+(]?(?:[0-9][\x20().-]{0,2}){7})[+(]{0,2}[0-9]++(?:[\x20().-]{1,2}[0-9]++)++(?![A-Za-z0-9_%+@#/-]|\.[A-Za-z0-9])"
              r"|(?:(?:[A-Za-z._%+@#/-]*+[0-9]){4}|[A-Za-z0-9._%+-]++@)[A-Za-z0-9._%+@#/-]*+)")
BYTE_AT_MOST_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
MARK, NO_MARK = "\u0001", "\u0002"


def valid(kind: str, match: Column) -> Column:
    """Whether a match of the pattern is one of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{BYTE_AT_MOST_255}(?:\.{BYTE_AT_MOST_255}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def parts(text: Column, pattern: str) -> Column:
    """The text cut at the matches of a pattern: what lies between them, and in turn the matches."""
    return F.split(F.regexp_replace(F.translate(text, MARK, NO_MARK), pattern, f"{MARK}$0{MARK}"), MARK)


def matches(text: Column, kind: str) -> Column:
    """The valid matches of one kind as an array of ``kind, start, end``."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(F.lit(kind).alias("kind"), state["at"].alias("start"), end.alias("end"))
        found = F.when(state["inside"], valid(kind, part)).otherwise(False)
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(found, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), none.alias("spans"))
    return F.aggregate(parts(text, PATTERNS[kind]), start, step, lambda state: state["spans"])


def mentions(text: Column) -> Column:
    """Everything that may be an identifier, with the two words before it in lower case."""
    none = F.array().cast("array<struct<context:string,value:string,start:int,end:int>>")

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        context = F.lower(F.regexp_extract(F.right(state["before"], F.lit(80)), r"(\S+\s+\S+)\s*$", 1))
        item = F.struct(context.alias("context"), part.alias("value"), state["at"].alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), part.alias("before"),
                        F.when(state["inside"], F.array_append(state["found"], item)).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"), none.alias("found"))
    return F.filter(F.aggregate(parts(text, IDENTIFIER), start, step, lambda state: state["found"]), lambda m: m["context"] != "")


def trusted_contexts(found: DataFrame, support: int, trust: float, rounds: int) -> DataFrame:
    """Contexts whose identifiers are mostly known ones or stand in other trusted contexts.

    ``found`` has ``context``, ``value`` and ``seed`` (known by its form).  In
    every round a context's score is the mean belief in its distinct values,
    and the belief in a value is 1 for seeds, else the best score of its
    contexts.  Contexts with fewer than ``support`` distinct values say nothing.
    """
    edges = found.groupBy("context", "value").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    known = edges.groupBy("value").agg(F.max("seed").alias("seed"))
    common = edges.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") >= support).select("context")
    edges = staged(edges.drop("seed").join(common, "context").join(known, "value"), "personal-graph")
    belief = edges.select("value", F.col("seed").alias("belief")).distinct()
    for _ in range(rounds):
        scores = edges.join(belief, "value").groupBy("context").agg(F.avg("belief").alias("score"))
        belief = staged(edges.join(scores, "context").groupBy("value").agg(
            F.greatest(F.max("seed"), F.max("score")).alias("belief")), "personal-belief")
    return scores.where(F.col("score") >= trust).select("context")


def find_personal_data(docs: DataFrame, support: int = 5, trust: float = 0.6, rounds: int = 3) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of ``kind, start, end``.

    Spans are ordered by kind as in ``KINDS``, then by start; those of the kind
    ``context`` never overlap the others.  A null text has none.  Rows that
    repeat a ``doc_id`` each keep their own patterns' spans and share those
    found by context.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = staged(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.concat(*[matches(text, kind) for kind in PATTERNS]).alias("spans"), mentions(text).alias("mentions")), "personal-spans")
    found = scanned.where(F.size("mentions") > 0).select("doc_id", "spans", F.explode("mentions").alias("m")).select(
        "doc_id", "m.*", F.exists("spans", lambda s: (s["start"] < F.col("m.end")) & (s["end"] > F.col("m.start"))).alias("seed"))
    unseen = (found.where(~F.col("seed")).join(trusted_contexts(found, support, trust, rounds), "context")
              .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(F.lit("context").alias("kind"), "start", "end"))).alias("more")))
    return scanned.drop("mentions").join(unseen, "doc_id", "left").select(
        "doc_id", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")).alias("spans"))
