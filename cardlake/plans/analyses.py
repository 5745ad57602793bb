"""Analyses over the warehouse tables.

Each function takes warehouse frames (lazy, or read back from storage) and
returns a DataFrame; the caller chooses the action.

* power creep: do creatures get stronger for their mana cost over time?
* complexity creep: does rules text get longer over time?
* price by characteristic and by print era: which traits cost more, and do
  newer prints cost more at equal mana cost?
* volatility: which color groups' prices are most spread out each week?
  "Volatility" is the sample standard deviation of all card-day prices in a
  week and color-count group, not a card's change over time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions import columns as X
from cardlake.operators import stats
from cardlake.plans.warehouse import Warehouse

ERA_SPLIT_YEAR = 2020
MIN_GROUP_ROWS = 3
PEAK_COLORS = 4
TOP_DEVIATIONS = 25


def card_catalog(wh: Warehouse) -> DataFrame:
    """The 16-column card view: inner join of ``card``, ``card_types`` and ``card_mana`` on card_id."""
    return (wh.card.join(wh.card_types, "card_id").join(wh.card_mana, "card_id")
            .select("card_id", "name", "is_funny", "layout", "text", "print_date", "power", "toughness",
                    "sub_types", "types", "super_types", "color_id", "colors", "cmc", "mana_cost", "mana_value"))


def card_keyword_points(catalog: DataFrame) -> DataFrame:
    """``card_id, keyword_points, txt_len`` for every catalog card."""
    return catalog.select("card_id", X.keyword_points("text").alias("keyword_points"),
                          X.text_length("text").alias("txt_len"))


def power_creep(catalog: DataFrame, year: int = ERA_SPLIT_YEAR) -> DataFrame:
    """Strength points of creatures with whole-number stats, labelled by print era."""
    split = _dt.date(year, 1, 1)
    creatures = catalog.where(X.is_creature_word("types"))
    scored = creatures.select(
        "card_id", "name", "cmc", "print_date",
        X.whole_stat("power").alias("power_int"), X.whole_stat("toughness").alias("toughness_int"),
        X.keyword_points("text").alias("keyword_points"),
    ).where(F.col("power_int").isNotNull() & F.col("toughness_int").isNotNull()
            & F.col("print_date").isNotNull())
    era = F.when(F.col("print_date") < F.lit(split), f"pre-{year}").otherwise(f"post-{year}")
    return scored.select(
        "card_id", "name", "cmc", "power_int", "toughness_int", "keyword_points",
        X.power_points("power_int", "toughness_int", "keyword_points").alias("power_points"),
        era.alias("era"))


def power_creep_trend(creep: DataFrame) -> DataFrame:
    """Per era: rows and the least-squares quadratic of power points on mana cost."""
    return stats.quadratic_fit(creep, "cmc", "power_points", ["era"])


def power_creep_curve(creep: DataFrame, trend: DataFrame) -> DataFrame:
    """Each era's fitted curve at every observed mana cost."""
    coef = trend.where(F.col("a2").isNotNull()).select("era", "a2", "a1", "a0")
    x = F.col("cmc").cast("double")
    return (creep.select("era", "cmc").distinct().join(coef, "era")
            .select("era", "cmc", (F.col("a2") * x * x + F.col("a1") * x + F.col("a0")).alias("fitted")))


def power_creep_evidence(creep: DataFrame, year: int = ERA_SPLIT_YEAR) -> DataFrame:
    """Welch's t for the newer era's strength at each mana cost, and over all costs together.

    Costs with fewer than two cards in an era are left out.  The row without a
    cost weighs the others by their cards, so that eras are compared at equal cost.
    """
    old, new = F.col("era") == f"pre-{year}", F.col("era") == f"post-{year}"
    points = F.col("power_points").cast("double")
    per_cost = creep.groupBy("cmc").agg(
        F.count_if(old).alias("n_old"), F.count_if(new).alias("n_new"),
        F.avg(F.when(old, points)).alias("mean_old"), F.avg(F.when(new, points)).alias("mean_new"),
        F.var_samp(F.when(old, points)).alias("_v_old"), F.var_samp(F.when(new, points)).alias("_v_new"),
    ).where((F.col("n_old") >= 2) & (F.col("n_new") >= 2))
    error = F.sqrt(F.col("_v_old") / F.col("n_old") + F.col("_v_new") / F.col("n_new"))
    per_cost = per_cost.select("cmc", "n_old", "n_new", "mean_old", "mean_new", error.alias("std_error"))
    cards = F.col("n_old") + F.col("n_new")
    overall = per_cost.agg(
        F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"),
        (F.sum(cards * F.col("mean_old")) / F.sum(cards)).alias("mean_old"),
        (F.sum(cards * F.col("mean_new")) / F.sum(cards)).alias("mean_new"),
        (F.sqrt(F.sum(F.pow(cards * F.col("std_error"), F.lit(2)))) / F.sum(cards)).alias("std_error"),
    ).where(F.col("n_old").isNotNull()).withColumn("cmc", F.lit(None).cast("int"))
    difference = F.col("mean_new") - F.col("mean_old")
    return per_cost.unionByName(overall).select(
        "cmc", "n_old", "n_new", "mean_old", "mean_new", difference.alias("difference"), "std_error",
        F.when(F.col("std_error") > 0, difference / F.col("std_error")).alias("t"))


def complexity_creep(catalog: DataFrame) -> DataFrame:
    """Rules-text length of every catalog card against its print year."""
    return catalog.select("card_id", X.print_year("print_date").alias("year"),
                          X.text_length("text").alias("txt_len"))


def complexity_trend(creep: DataFrame) -> DataFrame:
    """Least-squares line of text length on print year over individual cards."""
    return stats.linear_fit(creep, "year", "txt_len")


def complexity_trend_line(creep: DataFrame, trend: DataFrame) -> DataFrame:
    """The fitted line at each observed year, when the fit exists.

    The fit is a single row, so it is applied as a scalar subquery rather
    than joined.
    """
    pts = creep.where(F.col("year").isNotNull() & F.col("txt_len").isNotNull())
    slope = trend.select("slope").scalar()
    intercept = trend.select("intercept").scalar()
    years = pts.select("year").distinct()
    return (years.select("year", (slope * F.col("year") + intercept).alias("fitted"))
            .where(F.col("fitted").isNotNull()))


def latest_card_price(card_price: DataFrame) -> DataFrame:
    """Newest price row per card; ties on the date go to the highest price."""
    newest = F.max(F.struct("date", "price")).alias("_m")
    return card_price.groupBy("card_id").agg(newest).select(
        "card_id", F.col("_m.price").alias("price"), F.col("_m.date").alias("price_date"))


def price_by_characteristic(wh: Warehouse) -> DataFrame:
    """Latest price of each card with a mana row, beside its colors, cost bucket and creature class."""
    latest = latest_card_price(wh.card_price).where(F.col("price").isNotNull())
    joined = (latest.join(wh.card.select("card_id", "name", "print_date"), "card_id")
              .join(wh.card_types.select("card_id", "types"), "card_id", "left")
              .join(wh.card_mana.select("card_id", "colors", "cmc"), "card_id", "left")
              .where(F.col("cmc").isNotNull()))
    return joined.select(
        "card_id", "name", "print_date", "price", "price_date", X.colors_label("colors").alias("colors"),
        "cmc", X.cmc_bucket("cmc").alias("cmc_bucket"), X.card_class("types").alias("card_class"))


def price_box_by_characteristic(by_characteristic: DataFrame) -> DataFrame:
    return stats.box_stats(by_characteristic, ["cmc_bucket", "card_class"], "price")


def price_by_era_and_cmc(wh: Warehouse) -> DataFrame:
    """Latest price of each dated card with a mana row, with its cost bucket and print era."""
    latest = latest_card_price(wh.card_price).where(F.col("price").isNotNull())
    joined = (latest.join(wh.card.select("card_id", "name", "print_date"), "card_id")
              .where(F.col("print_date").isNotNull())
              .join(wh.card_mana.select("card_id", "cmc"), "card_id")
              .where(F.col("cmc").isNotNull()))
    return joined.select("card_id", "name", "print_date", "price", "cmc",
                         X.cmc_bucket("cmc").alias("cmc_bucket"), X.print_era("print_date").alias("print_era"))


def price_box_by_era(by_era: DataFrame) -> DataFrame:
    return stats.box_stats(by_era, ["cmc_bucket", "print_era"], "price")


def price_change_by_era(wh: Warehouse) -> DataFrame:
    """Per print era: cards, mean change from first to latest stored price, rising and falling cards."""
    by_era = price_by_era_and_cmc(wh).select("card_id", "print_era", F.col("price").alias("_last"))
    first = wh.card_price.groupBy("card_id").agg(
        F.min(F.struct(F.col("date"), (-F.col("price")).alias("_neg"))).alias("_f"))
    first = first.select("card_id", (-F.col("_f._neg")).alias("_first"))
    change = F.col("_last") - F.col("_first")
    return by_era.join(first, "card_id").groupBy("print_era").agg(
        F.count(F.lit(1)).alias("cards"), F.avg(change.cast("double")).alias("mean_change"),
        F.count_if(change > 0).alias("rising"), F.count_if(change < 0).alias("falling"))


def priced_color_rows(wh: Warehouse, with_card: bool = False) -> DataFrame:
    """Price rows joined to their card's mana row, with week, color count and color amount."""
    rows = wh.card_price.join(wh.card_mana.select("card_id", "color_id"), "card_id")
    if with_card:
        rows = rows.join(wh.card.select("card_id", "name"), "card_id")
    n = X.color_count("color_id")
    return rows.select(
        "*", X.week_start("date").alias("week_start"), n.alias("color_count"),
        X.color_amount(n).alias("color_amount"))


def price_volatility_by_color(wh: Warehouse, min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """Weekly sample standard deviation of prices per color-count group (groups of ``min_rows``+)."""
    disp = stats.group_dispersion(priced_color_rows(wh), ["week_start", "color_amount"], "price", min_rows)
    return disp.select("week_start", "color_amount", F.col("stddev").alias("price_volatility"),
                       F.col("rows").alias("sample_size"))


def weekly_volatility(rows: DataFrame, min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """The same weekly measure over any ``(date, price, color_count)`` rows."""
    n = F.col("color_count")
    shaped = rows.select(X.week_start("date").alias("week_start"), X.color_amount(n).alias("color_amount"), "price")
    disp = stats.group_dispersion(shaped, ["week_start", "color_amount"], "price", min_rows)
    return disp.select("week_start", "color_amount", F.col("stddev").alias("price_volatility"),
                       F.col("rows").alias("sample_size"))


def color_group_daily_price(wh: Warehouse) -> DataFrame:
    """Daily mean price, distinct cards and rows per color-count group."""
    rows = priced_color_rows(wh)
    return rows.groupBy("date", "color_amount").agg(
        (F.sum("price").cast("double") / F.count("price")).alias("mean_price"),
        F.count_distinct("card_id").alias("cards"), F.count(F.lit(1)).alias("rows"))


def _peak_rows(wh: Warehouse, colors: int) -> DataFrame:
    return priced_color_rows(wh, with_card=True).where(F.col("color_count") == colors)


def peak_volatility_week(wh: Warehouse, colors: int = PEAK_COLORS, min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """The week whose prices of ``colors``-color cards are most spread out (nulls last, earliest on ties)."""
    weekly = stats.group_dispersion(_peak_rows(wh, colors), ["week_start"], "price", min_rows)
    return (weekly.select("week_start", F.col("mean").alias("week_avg_price"),
                          F.col("stddev").alias("week_stddev_price"), F.col("rows").alias("sample_size"))
            .orderBy(F.desc_nulls_last("week_stddev_price"), F.asc("week_start")).limit(1))


def volatility_outliers(wh: Warehouse, colors: int = PEAK_COLORS, k: int = TOP_DEVIATIONS,
                        min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """The ``k`` card-day prices of the peak week that deviate most from its mean.

    The peak week is at most one row, so broadcasting it is bounded.
    Measures are rounded to two places (half to even) after ranking.
    """
    peak = peak_volatility_week(wh, colors, min_rows)
    rows = _peak_rows(wh, colors).join(F.broadcast(peak), "week_start")
    dev = F.abs(F.col("price").cast("double") - F.col("week_avg_price"))
    ranked = (rows.select("week_start", F.col("date").alias("price_date"), "card_id", "name",
                          F.col("price").cast("double").alias("price"), "week_avg_price", "week_stddev_price",
                          "sample_size", dev.alias("abs_deviation"))
              .orderBy(F.desc("abs_deviation"), F.desc("price"), F.asc("card_id"), F.asc("price_date")).limit(k))
    return ranked.select(
        "week_start", "price_date", "card_id", "name", F.bround("price", 2).alias("price"),
        F.bround("week_avg_price", 2).alias("week_avg_price"),
        F.bround("week_stddev_price", 2).alias("week_stddev_price"), "sample_size",
        F.bround("abs_deviation", 2).alias("abs_deviation"))
