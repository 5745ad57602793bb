"""Operators over the price document: payload triage, daily store prices, shape reports.

Each payload is parsed once into a VARIANT with ``try_parse_json``; invalid
JSON gives null instead of failing the job, and typed fields are pulled out
of the variant with ``try_variant_get``, which nulls a mistyped field without
losing its siblings.  A card's whole price history sits in one row, so the
per-card work (choosing the finish, merging the store series by date) is
row-local and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardlake import schemas
from cardlake.functions import columns as X

SERIES_KINDS = ("retail.normal", "retail.foil", "retail.etched", "buylist.normal", "foil.normal")
CHANNELS = ("paper", "mtgo")
_OBJECT = "map<string,variant>"


def _sealed(payload: Column) -> Column:
    """The payload parsed as the first item of a list whose second item is its checksum.

    Spark's parser stops after the first complete value, so text behind a
    payload would pass unseen; here it breaks the list or displaces the checksum.
    """
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), F.md5(payload), F.lit('"]')))


def _reason(payload: Column, sealed: Column) -> Column:
    whole = F.try_variant_get(sealed, "$[1]", "string").eqNullSafe(F.md5(payload))
    first_char = F.regexp_extract(payload, r"^[ \t\n\r]*(.)", 1)
    return (F.when(payload.isNull(), "null")
            .when(~whole, "invalid_json")
            .when(first_char != "{", "not_object"))


def parse_payloads(docs: DataFrame) -> DataFrame:
    """``card_id, payload, v, reason``: each payload parsed to VARIANT exactly once.

    Used by the shape reports, which need every key.  The parse sits inside
    a generator so the optimizer cannot copy it into every expression that
    reads the variant (each copy would re-parse the whole text).
    """
    once = F.inline(F.array(F.struct(_sealed(F.col("payload")).alias("_sealed"))))
    return docs.select("card_id", "payload", once).select(
        "card_id", "payload", F.try_variant_get("_sealed", "$[0]", "variant").alias("v"),
        _reason(F.col("payload"), F.col("_sealed")).alias("reason"))


def payload_reason(payload: Column) -> Column:
    """Why a payload cannot be read: ``null``, ``invalid_json``, ``not_object``; null when it is usable.

    Valid JSON is one value and nothing else but white space: no single quotes,
    no ``NaN``, no repeated keys, no text behind the value.  The load, the
    quarantine and all counts share this test.
    """
    return _reason(payload, _sealed(payload))


def count_unparseable(reason: str = "reason") -> Column:
    """Aggregate over triaged rows: payloads that are not valid JSON text (null or malformed)."""
    return F.count_if(F.col(reason).isin("null", "invalid_json"))


def payload_quarantine(docs: DataFrame) -> DataFrame:
    """``card_id, payload, reason`` of each payload the load cannot read."""
    return (docs.select("card_id", "payload", payload_reason(F.col("payload")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def readable_payloads(docs: DataFrame) -> DataFrame:
    """``card_id, v``: usable payloads parsed to VARIANT (the only rows the shape reports read)."""
    return parse_payloads(docs).where(F.col("reason").isNull()).select("card_id", "v")


def parse_paper(docs: DataFrame, stores: Sequence[str]) -> DataFrame:
    """``card_id, payload, paper, reason``: the paper price object of each payload.

    The declared store fields are extracted with numbers and quoted numbers kept
    as text; ``reason`` tells which payloads are usable at all.
    """
    paper = ",".join(f"`{s}`:{schemas.STORE_QUOTES.simpleString()}" for s in stores)
    parsed = F.from_json("payload", f"paper struct<{paper}>")
    once = docs.select("card_id", "payload", F.inline(F.array(F.struct(
        parsed.alias("j"), payload_reason(F.col("payload")).alias("reason")))))
    return once.select("card_id", "payload", F.col("j.paper").alias("paper"), "reason")


def _empty_series() -> Column:
    return F.create_map().cast(schemas.SERIES.simpleString())


def _merge_by_date(series: Sequence[Column], names: Sequence[str]) -> Column:
    """One map date -> struct(store values) from one date -> price map per store."""
    first = F.transform_values(F.coalesce(series[0], _empty_series()),
                               lambda k, v: F.struct(v.alias(names[0])))
    merged = first
    for i in range(1, len(series)):
        merged = F.map_zip_with(merged, F.coalesce(series[i], _empty_series()), _combiner(names[:i], names[i]))
    return merged


def _combiner(done: Sequence[str], name: str):
    def combine(k, a, b):
        return F.struct(*[a[n].alias(n) for n in done], b.alias(name))
    return combine


def store_series_by_date(docs: DataFrame, stores: Sequence[str],
                         observation: Observation | None = None, merge: bool = True) -> DataFrame:
    """``card_id, is_foil_price, _by_date``: each card's chosen series merged into one date map.

    With ``merge=False`` the chosen series stay one column per store
    (``_s0``, ``_s1``, ...).
    """
    stores = list(stores)
    triaged = parse_paper(docs, stores)
    if observation is not None:
        triaged = triaged.observe(observation, count_unparseable().alias("bad_payloads"))
    paper = F.col("paper")
    leaves = []
    for s_ in stores:
        leaves += [paper[s_]["retail"]["normal"].alias(f"{s_}__n"), paper[s_]["foil"]["normal"].alias(f"{s_}__fn"),
                   paper[s_]["retail"]["foil"].alias(f"{s_}__rf")]
    parsed = triaged.where(F.col("reason").isNull()).select("card_id", *leaves)
    normal = [F.col(f"{s_}__n") for s_ in stores]
    has_normal = None
    for n in normal:
        test = F.coalesce(F.size(n) > 0, F.lit(False))
        has_normal = test if has_normal is None else (has_normal | test)
    foil_mode = ~has_normal
    chosen = [F.when(foil_mode, F.coalesce(F.col(f"{s_}__fn"), F.col(f"{s_}__rf"))).otherwise(F.col(f"{s_}__n"))
              for s_ in stores]
    series = parsed.select("card_id", foil_mode.alias("is_foil_price"),
                           *[c.alias(f"_s{i}") for i, c in enumerate(chosen)])
    if not merge:
        return series
    return series.select("card_id", "is_foil_price",
                         _merge_by_date([F.col(f"_s{i}") for i in range(len(stores))], stores).alias("_by_date"))


def daily_store_prices(docs: DataFrame, stores: Sequence[str] = schemas.STORES,
                       observation: Observation | None = None) -> DataFrame:
    """One row per card and quoted date with one paper price per store and their rounded mean.

    A card is in foil mode when no listed store has a non-empty
    ``retail.normal`` series; the mode is decided once per card.  Outside
    foil mode each store contributes ``retail.normal``; in foil mode it
    contributes ``foil.normal`` when that is an object (even empty), else
    ``retail.foil``.  Dates are kept as written.  ``price`` is the mean of the
    non-null store values rounded to two places as Python rounds a float.

    With an ``observation``, the count of unparseable payloads is reported
    as ``bad_payloads`` by the same job that reads them.
    """
    stores = list(stores)
    per_card = store_series_by_date(docs, stores, observation)
    rows = per_card.select("card_id", "is_foil_price", F.explode("_by_date").alias("date", "_q"))
    values = [X.numeric_text(F.col("_q")[s]).alias(s) for s in stores]
    out = rows.select("card_id", "date", "is_foil_price", *values)
    return out.withColumn("price", X.round_price(X.row_mean(stores)))


def priced_card_ids(docs: DataFrame, stores: Sequence[str] = schemas.STORES) -> DataFrame:
    """Card ids whose chosen series quote at least one date (those with a daily price row).

    Equivalent to the distinct ids of :func:`daily_store_prices` without
    exploding any series.
    """
    per_card = store_series_by_date(docs, list(stores), merge=False)
    quoted = None
    for i in range(len(stores)):
        test = F.coalesce(F.size(f"_s{i}") > 0, F.lit(False))
        quoted = test if quoted is None else (quoted | test)
    return per_card.where(quoted).select("card_id").distinct()


def payload_key_counts(docs: DataFrame) -> DataFrame:
    """Per (parent, key): how many usable payloads carry the key at the top level or under a channel."""
    v = F.col("v")
    levels = [F.struct(F.lit(None).cast("string").alias("parent"),
                       F.map_keys(F.try_variant_get(v, "$", _OBJECT)).alias("keys"))]
    for channel in CHANNELS:
        levels.append(F.struct(F.lit(channel).alias("parent"),
                               F.map_keys(F.try_variant_get(v, f"$.{channel}", _OBJECT)).alias("keys")))
    exploded = (readable_payloads(docs).select(F.inline(F.array(*levels)))
                .select("parent", F.explode("keys").alias("key")))
    return exploded.groupBy("parent", "key").agg(F.count(F.lit(1)).alias("payloads"))


def store_coverage(docs: DataFrame) -> DataFrame:
    """Per channel, store and series kind: cards whose series is a non-empty object, and its date keys."""
    v = F.col("v")
    stores = F.array(*[F.struct(F.lit(ch).alias("channel"),
                                F.try_variant_get(v, f"$.{ch}", _OBJECT).alias("stores")) for ch in CHANNELS])
    per_store = (readable_payloads(docs).select(F.inline(stores))
                 .select("channel", F.explode("stores").alias("store", "sv")))
    sv = F.col("sv")
    kinds = F.array(*[F.struct(F.lit(k).alias("series"),
                               F.size(F.try_variant_get(sv, f"$.{k}", _OBJECT)).alias("quotes")) for k in SERIES_KINDS])
    per_series = (per_store.where(F.try_variant_get(sv, "$", _OBJECT).isNotNull())
                  .select("channel", "store", F.inline(kinds)).where(F.col("quotes") > 0))
    return per_series.groupBy("channel", "store", "series").agg(
        F.count(F.lit(1)).alias("cards"), F.sum("quotes").cast("long").alias("quotes"))


def snapshot_prices(docs: DataFrame, card_ids: DataFrame | Sequence[str] | None) -> DataFrame:
    """Raw payload rows of the chosen card ids (all rows when ``card_ids`` is None).

    A large id list is passed as a DataFrame and applied as a semi-join, so it
    never has to fit on the driver; repeated ids do not repeat rows.
    """
    if card_ids is None:
        return docs.select("card_id", "payload")
    if not isinstance(card_ids, DataFrame):
        card_ids = docs.sparkSession.createDataFrame([(i,) for i in dict.fromkeys(card_ids)], "card_id string")
    ids = card_ids.select(F.col(card_ids.columns[0]).alias("card_id"))
    return docs.join(ids, "card_id", "left_semi").select("card_id", "payload")
