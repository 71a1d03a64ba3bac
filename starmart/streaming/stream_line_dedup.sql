-- Each distinct staged line row once.
SELECT DISTINCT * FROM stg_invoice_line
