-- Closing stock against the stock before and the day's movements, 2026-08-01 to 2026-11-30.
WITH stock AS (
    SELECT DISTINCT snapshot_date, store_id, upper(trim(sku)) AS sku, on_hand, cost FROM stock_daily
),
move AS (SELECT DISTINCT ON (move_id) *, upper(trim(sku)) AS code FROM stock_moves),
sold AS (SELECT sale_date AS day, store_id, sku, sum(quantity) AS quantity FROM sale_line GROUP BY ALL),
returned AS (SELECT return_date AS day, store_id, sku, sum(quantity) AS quantity FROM return_line GROUP BY ALL),
received AS (
    SELECT CAST(received_at AS DATE) AS day, to_store_id AS store_id, code AS sku, sum(quantity) AS quantity
    FROM move WHERE status = 3 GROUP BY ALL
),
sent AS (
    SELECT CAST(created_at AS DATE) AS day, from_store_id AS store_id, code AS sku, sum(quantity) AS quantity
    FROM move WHERE kind = 'transfer' AND status IN (2, 3) GROUP BY ALL
),
days AS (
    SELECT a.snapshot_date AS day, a.store_id, a.sku, a.on_hand AS opening, b.on_hand AS closing, b.cost
    FROM stock a JOIN stock b ON b.store_id = a.store_id AND b.sku = a.sku AND b.snapshot_date = a.snapshot_date + 1
    WHERE a.snapshot_date BETWEEN DATE '2026-08-01' AND DATE '2026-11-30'
),
moved AS (
    SELECT d.*, coalesce(s.quantity, 0) AS sold, coalesce(r.quantity, 0) AS returned,
           coalesce(i.quantity, 0) AS received, coalesce(o.quantity, 0) AS sent
    FROM days d
    LEFT JOIN sold s USING (day, store_id, sku)
    LEFT JOIN returned r USING (day, store_id, sku)
    LEFT JOIN received i USING (day, store_id, sku)
    LEFT JOIN sent o USING (day, store_id, sku)
)
SELECT day, store_id, sku, opening, sold, returned, received, sent, opening + received + returned - sold - sent AS expected,
       closing, closing - (opening + received + returned - sold - sent) AS difference,
       round((closing - (opening + received + returned - sold - sent)) * cost, 2) AS difference_value
FROM moved
