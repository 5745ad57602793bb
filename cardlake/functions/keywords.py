"""Ability terms used to score a card's rules text.

These values must match the scoring the analyses were defined with: 119
keyword abilities followed by four rules phrases, compared lower-cased.
"""

# Keyword abilities, in their published order.
KEYWORD_ABILITIES = (
    "Adapt", "Affinity", "Alliance", "Annihilator", "Ascend", "Assist",
    "Aura swap", "Banding", "Battle cry", "Bestow", "Bloodthirst", "Boast",
    "Bushido", "Buyback", "Cascade", "Champion", "Changeling", "Cipher",
    "Conspire", "Convoke", "Crew", "Cycling", "Dash", "Deathtouch",
    "Defender", "Delve", "Dethrone", "Devour", "Double strike", "Dredge",
    "Echo", "Enchant", "Enlist", "Entwine", "Epic", "Equip", "Escalate",
    "Escape", "Exhume", "Exploit", "Extort", "Fading", "Fear", "First strike",
    "Flash", "Flashback", "Flying", "Forecast", "Fortify", "Goad", "Graft",
    "Gravestorm", "Haunt", "Haste", "Hexproof", "Hidden agenda", "Horsemanship",
    "Indestructible", "Infect", "Intimidate", "Investigate", "Jump-start",
    "Kicker", "Landwalk", "Lifelink", "Living weapon", "Madness", "Manifest",
    "Menace", "Mentor", "Miracle", "Modular", "Morph", "Mutate", "Myriad",
    "Ninjutsu", "Offering", "Outlast", "Overload", "Persist", "Phasing",
    "Poisonous", "Proliferate", "Protection", "Prowess", "Prowl", "Rampage",
    "Reach", "Rebound", "Recover", "Reinforce", "Renown", "Replicate", "Riot",
    "Ripple", "Sacrifice", "Scry", "Shadow", "Shroud", "Skulk", "Soulbond",
    "Split second", "Storm", "Sunburst", "Surge", "Surveil", "Suspend",
    "Swampwalk", "Tempting offer", "Totem armor", "Toxic", "Trample",
    "Transmute", "Tribal", "Undying", "Unearth", "Vanishing", "Vigilance",
    "Ward",
)

# Rules phrases that also earn a point.
RULES_PHRASES = ("destroy target", "draw", "search your library", "add")


def default_terms() -> tuple[str, ...]:
    """All scoring terms, lower-cased, each kept once in first-seen order."""
    seen: dict[str, None] = {}
    for term in KEYWORD_ABILITIES + RULES_PHRASES:
        seen.setdefault(term.lower(), None)
    return tuple(seen)
