-- Current invoices, sale lines and completed returns, as the other statements here use them.
CREATE VIEW current_invoice AS
SELECT invoice_id, invoice_code, store_id, status, total, payments, CAST(created_at AS DATE) AS sale_date,
       nullif(upper(trim(customer_code)), '') AS customer
FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS version FROM invoices)
WHERE version = 1;

CREATE VIEW sale_line AS
WITH single AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY line_id) AS copy FROM invoice_lines) WHERE copy = 1),
sold AS (
    SELECT line_id, invoice_id, store_id, sale_date, customer, total, upper(trim(sku)) AS sku, quantity, price, subtotal,
           coalesce(nullif(upper(regexp_extract(substr(seller_label, 2), '(?is)(nv[0-9].{0,3})', 1)), ''), 'Undefined') AS seller,
           sum(subtotal) OVER (PARTITION BY invoice_id) AS lines_total
    FROM single JOIN current_invoice USING (invoice_id)
    WHERE status <> 2
)
-- Whole units; the halves of a positive ratio round up.
SELECT * EXCLUDE (total, lines_total),
       CASE WHEN lines_total > total AND lines_total <> 0 AND subtotal * total >= 0
            THEN (2 * CAST(subtotal * 100 AS HUGEINT) * CAST(total * 100 AS HUGEINT) + CAST(lines_total * 10000 AS HUGEINT))
                 // (2 * CAST(lines_total * 10000 AS HUGEINT))
            ELSE subtotal END AS net
FROM sold;

CREATE VIEW return_line AS
WITH docs AS (
    SELECT DISTINCT ON (upper(trim(return_code))) upper(trim(return_code)) AS code, invoice_id, store_id, status,
           CAST(created_at AS DATE) AS return_date
    FROM return_docs
),
single AS (SELECT DISTINCT ON (line_id) *, upper(trim(return_code)) AS code FROM return_lines)
SELECT line_id, code, invoice_id, store_id, return_date, upper(trim(sku)) AS sku, quantity, price,
       coalesce(nullif(upper(regexp_extract(substr(seller_label, 2), '(?is)(nv[0-9].{0,3})', 1)), ''), 'Undefined') AS seller
FROM single JOIN docs USING (code)
WHERE status = 1;
