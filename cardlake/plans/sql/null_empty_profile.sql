-- per printing column: null values, and empty text or empty lists
, flat AS (
    SELECT set_code, set_pos, card_pos, c.uuid AS card_id, c.name AS name, c.colorIdentity AS color_id, c.colors AS colors,
           c.manaCost AS mana_cost, c.isFunny AS is_funny, c.layout AS layout, c.printings AS printings, c.types AS types,
           c.subtypes AS sub_types, c.supertypes AS super_types, c.text AS text, c.power AS power, c.toughness AS toughness,
           c.originalReleaseDate AS print_date_raw,
           CASE WHEN regexp_full_match(c.convertedManaCost, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 1 END AS cmc,
           CASE WHEN regexp_full_match(c.manaValue, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 1 END AS mana_value
    FROM printings
)
SELECT 'set_code' AS column_name, count(*) FILTER (WHERE set_code IS NULL) AS null_values, count(*) FILTER (WHERE set_code = '') AS empty_values FROM flat
UNION ALL SELECT 'set_pos', count(*) FILTER (WHERE set_pos IS NULL), 0 FROM flat
UNION ALL SELECT 'card_pos', count(*) FILTER (WHERE card_pos IS NULL), 0 FROM flat
UNION ALL SELECT 'card_id', count(*) FILTER (WHERE card_id IS NULL), count(*) FILTER (WHERE card_id = '') FROM flat
UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL), count(*) FILTER (WHERE name = '') FROM flat
UNION ALL SELECT 'color_id', count(*) FILTER (WHERE color_id IS NULL), count(*) FILTER (WHERE len(color_id) = 0) FROM flat
UNION ALL SELECT 'colors', count(*) FILTER (WHERE colors IS NULL), count(*) FILTER (WHERE len(colors) = 0) FROM flat
UNION ALL SELECT 'cmc', count(*) FILTER (WHERE cmc IS NULL), 0 FROM flat
UNION ALL SELECT 'mana_value', count(*) FILTER (WHERE mana_value IS NULL), 0 FROM flat
UNION ALL SELECT 'mana_cost', count(*) FILTER (WHERE mana_cost IS NULL), count(*) FILTER (WHERE mana_cost = '') FROM flat
UNION ALL SELECT 'is_funny', count(*) FILTER (WHERE is_funny IS NULL), 0 FROM flat
UNION ALL SELECT 'layout', count(*) FILTER (WHERE layout IS NULL), count(*) FILTER (WHERE layout = '') FROM flat
UNION ALL SELECT 'printings', count(*) FILTER (WHERE printings IS NULL), count(*) FILTER (WHERE len(printings) = 0) FROM flat
UNION ALL SELECT 'types', count(*) FILTER (WHERE types IS NULL), count(*) FILTER (WHERE len(types) = 0) FROM flat
UNION ALL SELECT 'sub_types', count(*) FILTER (WHERE sub_types IS NULL), count(*) FILTER (WHERE len(sub_types) = 0) FROM flat
UNION ALL SELECT 'super_types', count(*) FILTER (WHERE super_types IS NULL), count(*) FILTER (WHERE len(super_types) = 0) FROM flat
UNION ALL SELECT 'text', count(*) FILTER (WHERE text IS NULL), count(*) FILTER (WHERE text = '') FROM flat
UNION ALL SELECT 'power', count(*) FILTER (WHERE power IS NULL), count(*) FILTER (WHERE power = '') FROM flat
UNION ALL SELECT 'toughness', count(*) FILTER (WHERE toughness IS NULL), count(*) FILTER (WHERE toughness = '') FROM flat
UNION ALL SELECT 'print_date_raw', count(*) FILTER (WHERE print_date_raw IS NULL), count(*) FILTER (WHERE print_date_raw = '') FROM flat
