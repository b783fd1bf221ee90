-- SKUs found together in at least ten baskets, with confidence and lift.
WITH item AS (SELECT upper(trim(sku)) AS sku FROM products WHERE coalesce(item_type, '') NOT IN ('KM', 'TSCD', 'VTTH', 'QKM')),
bought AS (SELECT DISTINCT invoice_id, sku FROM sale_line WHERE sku IN (SELECT sku FROM item)),
alone AS (SELECT sku, count(*) AS baskets FROM bought GROUP BY sku),
pair AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS together
    FROM bought a JOIN bought b ON a.invoice_id = b.invoice_id AND a.sku < b.sku
    GROUP BY ALL HAVING count(*) >= 10
)
SELECT sku_a, sku_b, together, a.baskets AS baskets_a, b.baskets AS baskets_b, together / a.baskets AS confidence_ab,
       together / b.baskets AS confidence_ba,
       together * (SELECT count(DISTINCT invoice_id) FROM bought) / (a.baskets * b.baskets) AS lift
FROM pair JOIN alone a ON a.sku = sku_a JOIN alone b ON b.sku = sku_b
