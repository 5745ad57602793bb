-- each name's printing with the smallest (set_pos, card_pos); null names form one group
SELECT c.name AS name, arg_min(c.uuid, (set_pos, card_pos)) AS card_id, arg_min(set_code, (set_pos, card_pos)) AS set_code,
       min(set_pos) AS set_pos, arg_min(card_pos, (set_pos, card_pos)) AS card_pos
FROM printings GROUP BY c.name
