-- shared prelude: one row per printing with its document position
WITH printings AS (
    SELECT set_code, set_pos, CAST(generate_subscripts(cards, 1) - 1 AS INTEGER) AS card_pos, unnest(cards) AS c
    FROM card_sets
)
