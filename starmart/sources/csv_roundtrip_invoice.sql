-- The staged invoices, as the round trip must return them.
SELECT * FROM stg_invoice
