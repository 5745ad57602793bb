-- one row per printing with document positions, source fields under warehouse names, plain-number mana values
SELECT set_code, set_pos, card_pos, c.uuid AS card_id, c.name AS name, c.colorIdentity AS color_id, c.colors AS colors,
       CASE WHEN regexp_full_match(c.convertedManaCost, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(c.convertedManaCost AS DOUBLE) END AS cmc,
       CASE WHEN regexp_full_match(c.manaValue, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(c.manaValue AS DOUBLE) END AS mana_value,
       c.manaCost AS mana_cost, c.isFunny AS is_funny, c.layout AS layout, c.printings AS printings, c.types AS types,
       c.subtypes AS sub_types, c.supertypes AS super_types, c.text AS text, c.power AS power, c.toughness AS toughness,
       c.originalReleaseDate AS print_date_raw
FROM printings
