"""Studies of single cards' prices: who moves, who costs more, who drives a group's spread.

Each function takes frames of the load and returns a DataFrame.  Windows run
only where a group is bounded, by a card's days or by the distinct prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import columns as X
from cardlake.functions.keywords import default_terms
from cardlake.plans import analyses as A
from cardlake.plans.warehouse import Warehouse


def card_price_volatility(card_price: DataFrame) -> DataFrame:
    """Per card: days with a price, day-to-day changes, their standard deviation and the largest one.

    A change needs prices on two successive calendar days, the earlier one
    above 0; a day after a gap gives none.  Of several prices for a day the
    highest counts.
    """
    daily = card_price.groupBy("card_id", "date").agg(F.max("price").cast("double").alias("price"))
    by_day = Window.partitionBy("card_id").orderBy("date")
    before = F.lag("price").over(by_day)
    follows = F.lag("date").over(by_day) == F.date_sub("date", 1)
    change = F.when(follows & (before > 0), F.col("price") / before - 1)
    return daily.select("card_id", change.alias("change")).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("days"), F.count("change").alias("changes"),
        F.stddev_samp("change").alias("volatility"), F.max(F.abs("change")).alias("largest_change"))


def latest_printing_price(prices: DataFrame) -> DataFrame:
    """``card_id, price, price_date``: the latest daily price of every card id in the price document."""
    usable = prices.select("card_id", X.money("price").alias("price"), X.lenient_date("date").alias("date"))
    return A.latest_card_price(usable.where(F.col("price").isNotNull() & F.col("date").isNotNull()))


def printing_price_range(printings: DataFrame, prices: DataFrame) -> DataFrame:
    """Per name with a priced printing: its cheapest and dearest printing, and its first printing's price.

    All printings count, each card id once; equal prices go to the smallest id.
    """
    priced = (printings.where(F.col("name").isNotNull()).select("name", "card_id", "set_pos", "card_pos")
              .join(latest_printing_price(prices), "card_id", "left"))
    has_price = F.col("price").isNotNull()
    per_name = priced.groupBy("name").agg(
        F.count_distinct(F.when(has_price, F.col("card_id"))).alias("priced_printings"),
        F.min(F.when(has_price, F.struct("price", "card_id"))).alias("_low"),
        F.min(F.when(has_price, F.struct((-F.col("price")).alias("_minus"), "card_id", "price"))).alias("_high"),
        F.min(F.struct("set_pos", "card_pos", "price")).alias("_first"))
    return per_name.where(F.col("priced_printings") > 0).select(
        "name", "priced_printings", F.col("_low.card_id").alias("cheapest_card_id"),
        F.col("_low.price").alias("cheapest_price"), F.col("_high.card_id").alias("dearest_card_id"),
        F.col("_high.price").alias("dearest_price"), F.col("_first.price").alias("first_price"))


def card_characteristics(kept: DataFrame, sets: DataFrame) -> DataFrame:
    """``card_id, characteristic, value`` for each trait of the kept cards' printings, once per card.

    Rarity is no warehouse field, so it is looked up in the card document by position.
    """
    rarity = sets.select("set_pos", F.posexplode("cards.rarity").alias("card_pos", "rarity"))
    cards = kept.join(rarity, ["set_pos", "card_pos"], "left")
    colors = F.when(F.coalesce(F.size("colors"), F.lit(0)) <= 0, F.array(F.lit("Colorless"))).otherwise(F.col("colors"))
    text = F.lower("text")
    keywords = F.filter(F.array(*[F.lit(t) for t in default_terms()]), lambda term: text.contains(term))

    def traits(name: str, values: Column) -> Column:
        pairs = F.transform(values, lambda v: F.struct(F.lit(name).alias("characteristic"), v.alias("value")))
        return F.coalesce(pairs, F.array().cast("array<struct<characteristic:string,value:string>>"))

    found = F.concat(
        traits("color", colors), traits("type", F.col("types")), traits("subtype", F.col("sub_types")),
        traits("supertype", F.col("super_types")), traits("rarity", F.array("rarity")),
        traits("layout", F.array("layout")), traits("cmc", F.array(X.int_or_zero("cmc").cast("string"))),
        traits("keyword", keywords))
    return cards.select("card_id", F.inline(F.array_distinct(found))).where(F.col("value").isNotNull())


def characteristic_prices(priced: DataFrame, traits: DataFrame) -> DataFrame:
    """Per characteristic and value: cards that have it, their median price, and the median of all others.

    ``priced`` has one row ``card_id, price`` per card.  The others of a value are
    never listed: the k-th of them is the (k + j)-th of all cards, where j
    cards with the value cost no more than it.  So each value needs only its own
    prices and a look-up by rank.  Ranks run over distinct prices, whose
    number is bounded by the price range, not by the number of cards.
    """
    keys = ["characteristic", "value"]
    in_order = Window.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = priced.groupBy("price").agg(F.count(F.lit(1)).alias("_cards")).select(
        "price", F.sum("_cards").over(in_order).alias("_upto"), "_cards")
    total = ranks.select(F.max("_upto")).scalar()

    own = traits.join(priced, "card_id").groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("_own"))
    group = Window.partitionBy(*keys)
    own_before = F.sum("_own").over(group.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_own")
    placed = (own.select("*", own_before.alias("_own_before"), (total - F.sum("_own").over(group)).alias("_others"))
              .join(ranks, "price"))
    cheaper_others = F.col("_upto") - F.col("_cards") - F.col("_own_before")

    def rank_of(k: Column) -> Column:
        return F.max(k) + F.sum(F.when(cheaper_others < k, F.col("_own")).otherwise(0))

    lower, upper = F.floor((F.col("_others") + 1) / 2), F.floor(F.col("_others") / 2) + 1
    values = placed.groupBy(*keys).agg(
        F.sum("_own").alias("cards"), F.percentile(F.col("price").cast("double"), F.lit(0.5), F.col("_own")).alias("median_price"),
        F.when(F.max("_others") > 0, F.array(rank_of(lower), rank_of(upper))).alias("_middle"))

    # A rank's price is that of the first run of equal prices reaching up to it.
    wanted = values.select(*keys, "cards", "median_price", F.explode_outer("_middle").alias("_rank"))
    runs = ranks.select(F.col("_upto").alias("_rank"), "price")
    downwards = Window.orderBy(F.desc("_rank"), F.asc_nulls_last("price")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = wanted.unionByName(runs, allowMissingColumns=True).select(
        *keys, "cards", "median_price", F.when(F.col("_rank").isNotNull(), F.last("price", ignorenulls=True).over(downwards)).alias("_price"))
    return found.where(F.col("characteristic").isNotNull()).groupBy(*keys).agg(
        F.max("cards").alias("cards"), F.max("median_price").alias("median_price"),
        F.avg(F.col("_price").cast("double")).alias("rest_median"))


def price_terms(by_characteristic: DataFrame, kept: DataFrame, sets: DataFrame, reprints: DataFrame) -> DataFrame:
    """``log_price`` and ``terms``, the measured characteristics, of every card with a latest price above 0."""
    rarity = sets.select("set_pos", F.posexplode("cards.rarity").alias("card_pos", "rarity")).groupBy("set_pos", "card_pos").agg(F.min("rarity").alias("rarity"))
    cards = (by_characteristic.where("price > 0").select("card_id", "name", "price", "cmc", "card_class")
             .join(kept.select("card_id", "set_pos", "card_pos", "super_types", "text", F.col("colors").alias("_colors")), "card_id")
             .join(rarity, ["set_pos", "card_pos"], "left").join(reprints.select("name", "distinct_sets"), "name", "left"))
    measures = {
        "cmc": F.col("cmc"), "creature": F.col("card_class") == "Creature", "colors": F.size(F.array_distinct(F.array_compact("_colors"))),
        "legendary": F.array_contains("super_types", "Legendary"), "keyword_points": X.keyword_points("text"), "printings": F.col("distinct_sets")}
    terms = [F.struct(F.lit(name).alias("term"), F.coalesce(value.cast("double"), F.lit(0.0)).alias("value")) for name, value in measures.items()]
    rare = F.struct(F.concat(F.lit("rarity "), "rarity").alias("term"), F.lit(1.0).alias("value"))
    return cards.select(F.log(F.col("price").cast("double")).alias("log_price"), F.when(
        F.coalesce("rarity", F.lit("common")) == "common", F.array(*terms)).otherwise(F.array(*terms, rare)).alias("terms"))


def _variance(rows: str, total: str, squares: str) -> Column:
    """Sample variance from exact whole-number sums, as the digits of a long division.

    The digits (whole part, then twice 18 decimal places) order variances exactly,
    so equal spreads tie whatever order the rows came in.  Null below two rows.
    """
    part = f"({rows} * ({rows} - 1))"
    spread = f"(cast({rows} as decimal(12,0)) * {squares} - {total} * {total})"
    pieces = F.expr(f"named_struct('n', cast({spread} as decimal(38,0)), 'd', cast(nullif({part}, 0) as decimal(19,0)))")

    def digits(piece: Column) -> Column:
        n, d = piece["n"], piece["d"]
        unit = F.lit(10 ** 18).cast("decimal(19,0)")
        whole = F.call_function("div", n, d)
        rest = (n % d).cast("decimal(19,0)")
        first = F.call_function("div", rest * unit, d)
        left = ((rest * unit) % d).cast("decimal(19,0)")
        return F.struct(whole.alias("whole"), first.alias("first"), F.call_function("div", left * unit, d).alias("second"))

    return F.when(F.expr(f"{rows} >= 2"), digits(pieces))


def _deviation(variance: str) -> Column:
    """Standard deviation in money from a variance of cents."""
    return F.sqrt(F.col(f"{variance}.whole").cast("double") + F.col(f"{variance}.first").cast("double") / 1e18) / 100


def volatility_drivers(wh: Warehouse, min_rows: int = A.MIN_GROUP_ROWS) -> DataFrame:
    """Per week and color group: the card without which prices would be least spread out.

    Sums per card are taken off the group's sums, so no group is gathered or
    computed again for each of its cards.  Prices are summed as whole cents.
    """
    keys = ["week_start", "color_amount"]
    cents = (F.col("price") * 100).cast("decimal(10,0)")
    per_card = A.priced_color_rows(wh).groupBy(*keys, "card_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(cents).cast("decimal(19,0)").alias("_sum"),
        F.sum((cents * cents).cast("decimal(20,0)")).cast("decimal(26,0)").alias("_squares"))
    groups = per_card.groupBy(*keys).agg(
        F.sum("_rows").alias("sample_size"), F.sum("_sum").cast("decimal(19,0)").alias("_all_sum"),
        F.sum("_squares").cast("decimal(26,0)").alias("_all_squares")).where(F.col("sample_size") >= min_rows)
    without = per_card.join(groups, keys).select(
        *keys, "sample_size", "_all_sum", "_all_squares", "card_id", "_rows",
        (F.col("sample_size") - F.col("_rows")).alias("_n"),
        (F.col("_all_sum") - F.col("_sum")).cast("decimal(19,0)").alias("_s"),
        (F.col("_all_squares") - F.col("_squares")).cast("decimal(26,0)").alias("_q"))
    ranked = without.withColumn("_without", _variance("_n", "_s", "_q"))
    best = ranked.groupBy(*keys, "sample_size", "_all_sum", "_all_squares").agg(
        F.min(F.struct(F.col("_without").isNull().alias("_none"), "_without", "card_id", "_rows")).alias("_best"))
    return best.withColumn("_group", _variance("sample_size", "_all_sum", "_all_squares")).select(
        *keys, _deviation("_group").alias("price_volatility"), "sample_size",
        F.col("_best.card_id").alias("driver_card_id"), F.col("_best._rows").alias("driver_rows"),
        _deviation("_best._without").alias("volatility_without"))
