-- Rows and revenue of the source lines, the fact and the dropped lines.
WITH dropped AS (
  SELECT l.* FROM stg_invoice_line l
  LEFT JOIN stg_invoice i ON l.InvoiceId = i.InvoiceId
  LEFT JOIN stg_store_customer c ON i.CustomerId = c.CustomerId
  LEFT JOIN stg_track t ON l.TrackId = t.TrackId
  WHERE i.InvoiceId IS NULL OR c.CustomerId IS NULL OR t.TrackId IS NULL
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM stg_invoice_line) AS source_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM fact_rows) AS fact_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM dropped) AS dropped_rows,
       (SELECT CAST(coalesce(sum(Quantity * UnitPrice), 0) AS DECIMAL(38,2)) FROM stg_invoice_line) AS source_revenue,
       (SELECT CAST(coalesce(sum(Total), 0) AS DECIMAL(38,2)) FROM fact_rows) AS fact_revenue,
       (SELECT CAST(coalesce(sum(Quantity * UnitPrice), 0) AS DECIMAL(38,2)) FROM dropped) AS dropped_revenue
