-- Invoice line ids delivered more than once, with their distinct versions.
SELECT InvoiceLineId, CAST(sum(c) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT InvoiceLineId, InvoiceId, TrackId, UnitPrice, Quantity, count(*) AS c
      FROM stg_invoice_line GROUP BY ALL)
GROUP BY InvoiceLineId HAVING sum(c) > 1
