"""Cheaper alternatives against comparing every card with every other."""

import random
from decimal import Decimal

from cardlake.plans import alternatives

PRICED, KEPT = "card_id string, price decimal(8,2)", "card_id string, text string, color_id array<string>"


def suggest(spark, cards):
    """``cards``: id, price, text, color identity."""
    priced = spark.createDataFrame([(i, Decimal(p) / 100) for i, p, _, _ in cards], PRICED)
    kept = spark.createDataFrame([(i, text, colors) for i, _, text, colors in cards], KEPT)
    return [tuple(r) for r in alternatives.cheaper_alternatives(alternatives.card_wordings(priced, kept)).orderBy("card_id", "rank").collect()]


def compare_all(cards):
    out = []
    for i, price, text, colors in sorted(cards):
        words, found = set((text or "").lower().split()), []
        for j, other_price, other_text, other_colors in cards:
            other = set((other_text or "").lower().split())
            if words and other and i != j and other_price < price and set(other_colors or []) - {None} <= set(colors or []):
                similarity = len(words & other) / len(words | other)
                if similarity >= 0.5:
                    found.append((-similarity, other_price, j))
        out += [(i, rank, j, -s, Decimal(price) / 100, Decimal(p) / 100) for rank, (s, p, j) in enumerate(sorted(found)[:3], 1)]
    return out


def test_equals_comparing_all_cards(spark):
    rng = random.Random(3)
    cards = []
    for i in range(400):
        # A third of the cards share one text; the others draw from few words, some of them frequent.
        words = ["Draw", "a", "card."] if i % 3 == 0 else [rng.choice("abcdefghij"[:rng.randrange(2, 11)]) for _ in range(rng.randrange(0, 9))]
        rng.shuffle(words)
        text = "".join(rng.choice((w, w.upper())) + rng.choice((" ", "\n", "  ", " ")) for w in words)
        cards.append((f"c{i}", rng.randrange(1, 60), text or None, rng.choice((None, [], ["W"], ["W", "U"], ["U", "W", "W"], ["B", None]))))
    want = compare_all(cards)
    assert len(want) > 500 and suggest(spark, cards) == want


def test_case_order_and_repeats_do_not_matter(spark):
    got = suggest(spark, [("a", 200, "Flying, haste", ["R"]), ("b", 100, " Haste  Flying, haste", None), ("c", 50, "Haste Flying,", ["G"]), ("d", 10, " ", None)])
    assert got == [("a", 1, "b", 1.0, Decimal(2), Decimal(1))]
    assert suggest(spark, []) == []
