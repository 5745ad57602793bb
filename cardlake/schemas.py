"""Declared schemas of the raw inputs and the warehouse tables.

Reading with declared schemas keeps scans pruned to the fields the jobs use
and makes untidy documents fail field by field instead of row by row.
"""

from pyspark.sql import types as T

STORES = ("cardmarket", "tcgplayer", "manapool", "cardkingdom")
"""Paper stores whose prices are averaged into the daily card price, in averaging order."""

FEED_STORES = ("cardmarket", "tcgplayer", "manapool", "cardkingdom", "cardhoarder", "cardsphere")
"""Every store the quote feed may name (after trimming and lower-casing)."""

STRINGS = T.ArrayType(T.StringType())

CARD_FIELDS = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("colorIdentity", STRINGS),
    T.StructField("colors", STRINGS),
    T.StructField("convertedManaCost", T.StringType()),
    T.StructField("manaValue", T.StringType()),
    T.StructField("manaCost", T.StringType()),
    T.StructField("isFunny", T.BooleanType()),
    T.StructField("layout", T.StringType()),
    T.StructField("printings", STRINGS),
    T.StructField("types", STRINGS),
    T.StructField("subtypes", STRINGS),
    T.StructField("supertypes", STRINGS),
    T.StructField("text", T.StringType()),
    T.StructField("power", T.StringType()),
    T.StructField("toughness", T.StringType()),
    T.StructField("originalReleaseDate", T.StringType()),
    T.StructField("number", T.StringType()),
    T.StructField("rarity", T.StringType()),
])

CARD_SETS = T.StructType([
    T.StructField("set_code", T.StringType(), False),
    T.StructField("set_pos", T.LongType(), False),
    T.StructField("set_name", T.StringType()),
    T.StructField("set_type", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("cards", T.ArrayType(CARD_FIELDS)),
])

PRICE_DOCS = T.StructType([
    T.StructField("card_id", T.StringType(), False),
    T.StructField("payload", T.StringType()),
])

PRICE_TICKS = T.StructType([
    T.StructField("tick_id", T.LongType(), False),
    T.StructField("card_id", T.StringType(), False),
    T.StructField("channel", T.StringType(), False),
    T.StructField("store", T.StringType(), False),
    T.StructField("price_list", T.StringType(), False),
    T.StructField("finish", T.StringType(), False),
    T.StructField("currency", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quoted_at", T.TimestampType(), False),
    T.StructField("received_at", T.TimestampType(), False),
])

CURRENCY_RATES = T.StructType([
    T.StructField("rate_id", T.LongType(), False),
    T.StructField("currency", T.StringType(), False),
    T.StructField("rate_date", T.DateType(), False),
    T.StructField("usd_rate", T.DoubleType()),
])

# A date -> price series.  Prices are read as text so that quoted numbers
# ("2.50") survive; they are cast after the series is exploded.
SERIES = T.MapType(T.StringType(), T.StringType())

STORE_QUOTES = T.StructType([
    T.StructField("retail", T.StructType([
        T.StructField("normal", SERIES),
        T.StructField("foil", SERIES),
        T.StructField("etched", SERIES),
    ])),
    T.StructField("buylist", T.StructType([T.StructField("normal", SERIES)])),
    T.StructField("foil", T.StructType([T.StructField("normal", SERIES)])),
])

PAPER = T.StructType([T.StructField(store, STORE_QUOTES) for store in STORES])

CARD_TABLE = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_funny", T.BooleanType()),
    T.StructField("layout", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("print_date", T.DateType()),
    T.StructField("power", T.StringType()),
    T.StructField("toughness", T.StringType()),
])

CARD_TYPES_TABLE = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("sub_types", T.StringType()),
    T.StructField("types", T.StringType()),
    T.StructField("super_types", T.StringType()),
])

CARD_MANA_TABLE = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("color_id", T.StringType()),
    T.StructField("colors", T.StringType()),
    T.StructField("cmc", T.IntegerType()),
    T.StructField("mana_cost", T.StringType()),
    T.StructField("mana_value", T.IntegerType()),
])

CARD_PRICE_TABLE = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("price", T.DecimalType(8, 2)),
    T.StructField("date", T.DateType()),
    T.StructField("printings", T.StringType()),
])

WAREHOUSE_TABLES = {
    "card": CARD_TABLE,
    "card_types": CARD_TYPES_TABLE,
    "card_mana": CARD_MANA_TABLE,
    "card_price": CARD_PRICE_TABLE,
}
