-- Payments against invoice totals per day and store.
WITH payment AS (SELECT invoice_id, unnest(payments) AS p FROM current_invoice),
taken AS (
    SELECT invoice_id, sum(p.amount) AS paid, sum(p.amount) FILTER (lower(trim(p.method)) = 'cash') AS cash
    FROM payment GROUP BY invoice_id
),
invoice AS (
    SELECT sale_date, store_id, total, coalesce(paid, 0) AS paid, coalesce(cash, 0) AS cash
    FROM current_invoice LEFT JOIN taken USING (invoice_id) WHERE status <> 2
)
SELECT sale_date, store_id, count(*) AS invoices, coalesce(sum(total), 0) AS invoiced, sum(paid) AS paid, sum(cash) AS cash,
       coalesce(sum(paid - total), 0) AS difference, count_if(total IS NULL OR paid <> total) AS unbalanced
FROM invoice GROUP BY sale_date, store_id
