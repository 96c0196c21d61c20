-- Level by level: each frequent set keeps the list of its orders and grows by one later category.
-- Uses: categorised_lines
WITH RECURSIVE entries AS (
    SELECT DISTINCT order_id, category FROM categorised_lines WHERE order_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) AS baskets, greatest(ceil(baskets / 1000), 10) AS needed FROM entries
), found AS (
    SELECT [category] AS categories, list(order_id) AS holders
    FROM entries GROUP BY category HAVING count(*) >= (SELECT needed FROM total)
    UNION ALL
    SELECT list_append(categories, category), list(order_id)
    FROM (SELECT categories, unnest(holders) AS order_id FROM found) JOIN entries USING (order_id)
    WHERE category > categories[-1] GROUP BY categories, category HAVING count(*) >= (SELECT needed FROM total)
)
SELECT categories, len(categories)::INTEGER AS set_size, len(holders) AS orders, len(holders) / baskets AS support
FROM found, total
