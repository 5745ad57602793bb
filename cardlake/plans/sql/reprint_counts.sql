-- per non-null name: printing rows, distinct sets, distinct codes listed by the first printing, its id
SELECT c.name AS name, count(*) AS printings_rows, count(DISTINCT set_code) AS distinct_sets,
       CAST(coalesce(len(list_distinct(arg_min(c.printings, (set_pos, card_pos)))), 0) AS INTEGER) AS listed_printings,
       arg_min(c.uuid, (set_pos, card_pos)) AS first_card_id
FROM printings WHERE c.name IS NOT NULL GROUP BY c.name
