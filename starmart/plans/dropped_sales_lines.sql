-- Staged lines the fact leaves out, with the first reason that applies.
SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, l.UnitPrice, l.Quantity,
       CASE WHEN i.InvoiceId IS NULL THEN 'unknown_invoice'
            WHEN c.CustomerId IS NULL THEN 'unknown_customer'
            WHEN t.TrackId IS NULL THEN 'unknown_track' END AS reason
FROM stg_invoice_line l
LEFT JOIN stg_invoice i ON l.InvoiceId = i.InvoiceId
LEFT JOIN stg_store_customer c ON i.CustomerId = c.CustomerId
LEFT JOIN stg_track t ON l.TrackId = t.TrackId
WHERE i.InvoiceId IS NULL OR c.CustomerId IS NULL OR t.TrackId IS NULL
