-- per channel, store and series kind: cards whose series is a non-empty object, and their date keys
WITH docs AS (
    SELECT payload::JSON AS j FROM price_docs
    WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
),
stores AS (
    SELECT 'paper' AS channel, k AS store, json_extract(j, '$.paper') -> k AS sv
    FROM docs, unnest(json_keys(j, '$.paper')) t(k) WHERE json_type(j, '$.paper') = 'OBJECT'
    UNION ALL
    SELECT 'mtgo', k, json_extract(j, '$.mtgo') -> k
    FROM docs, unnest(json_keys(j, '$.mtgo')) t(k) WHERE json_type(j, '$.mtgo') = 'OBJECT'
),
kinds AS (
    SELECT channel, store, 'retail.normal' AS series, json_keys(sv, '$.retail.normal') AS keys FROM stores WHERE json_type(sv, '$.retail.normal') = 'OBJECT'
    UNION ALL
    SELECT channel, store, 'retail.foil' AS series, json_keys(sv, '$.retail.foil') AS keys FROM stores WHERE json_type(sv, '$.retail.foil') = 'OBJECT'
    UNION ALL
    SELECT channel, store, 'retail.etched' AS series, json_keys(sv, '$.retail.etched') AS keys FROM stores WHERE json_type(sv, '$.retail.etched') = 'OBJECT'
    UNION ALL
    SELECT channel, store, 'buylist.normal' AS series, json_keys(sv, '$.buylist.normal') AS keys FROM stores WHERE json_type(sv, '$.buylist.normal') = 'OBJECT'
    UNION ALL
    SELECT channel, store, 'foil.normal' AS series, json_keys(sv, '$.foil.normal') AS keys FROM stores WHERE json_type(sv, '$.foil.normal') = 'OBJECT'
)
SELECT channel, store, series, count(*) AS cards, CAST(sum(len(keys)) AS BIGINT) AS quotes
FROM kinds WHERE len(keys) > 0 GROUP BY ALL
