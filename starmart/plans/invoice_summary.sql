-- One row per invoice with kept sales.
SELECT f.InvoiceId, i.CustomerId, CAST(i.InvoiceDate AS DATE) AS invoice_date,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(f.Quantity) AS BIGINT) AS units,
       CAST(sum(f.Quantity * f.UnitPrice) AS DECIMAL(38,2)) AS revenue
FROM fact_rows f JOIN stg_invoice i ON f.InvoiceId = i.InvoiceId
GROUP BY f.InvoiceId, i.CustomerId, i.InvoiceDate
