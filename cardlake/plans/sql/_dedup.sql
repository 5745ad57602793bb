-- shared prelude: deduplicated ticks with store key, UTC quote day and validity
WITH dedup AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY received_at) AS _rn FROM price_ticks
    ) WHERE _rn = 1
),
known AS (
    SELECT DISTINCT c.uuid AS card_id FROM (SELECT unnest(cards) AS c FROM card_sets) WHERE c.uuid IS NOT NULL
),
checked AS (
    SELECT d.*, lower(trim(d.store)) AS store_key,
           DATE '1970-01-01' + CAST(floor(epoch_us(d.quoted_at) / 86400000000) AS INTEGER) AS day,
           CASE WHEN d.price IS NULL THEN 'no_price'
                WHEN d.price <= 0 THEN 'bad_price'
                WHEN d.currency IS NULL THEN 'no_currency'
                WHEN lower(trim(d.store)) NOT IN ('cardmarket','tcgplayer','manapool','cardkingdom','cardhoarder','cardsphere') THEN 'unknown_store'
                WHEN k.card_id IS NULL THEN 'unknown_card' END AS reason
    FROM dedup d LEFT JOIN known k ON d.card_id = k.card_id
),
valid AS (SELECT * FROM checked WHERE reason IS NULL)
