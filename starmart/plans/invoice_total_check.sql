-- Invoices whose stated total differs from the sum of their lines.
WITH lt AS (SELECT InvoiceId, sum(Quantity * UnitPrice) AS s FROM stg_invoice_line GROUP BY InvoiceId)
SELECT i.InvoiceId, i.Total AS invoice_total, CAST(coalesce(lt.s, 0) AS DECIMAL(38,2)) AS lines_total,
       CAST(i.Total - coalesce(lt.s, 0) AS DECIMAL(38,2)) AS difference
FROM stg_invoice i LEFT JOIN lt ON i.InvoiceId = lt.InvoiceId
WHERE i.Total IS NULL OR i.Total <> coalesce(lt.s, 0)
