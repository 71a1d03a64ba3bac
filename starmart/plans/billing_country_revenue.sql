-- Revenue and sale rows per billing country and year of sale.
SELECT i.BillingCountry AS billing_country, CAST(year(i.InvoiceDate) AS BIGINT) AS year,
       CAST(sum(f.Quantity * f.UnitPrice) AS DECIMAL(38,2)) AS revenue, CAST(count(*) AS BIGINT) AS sales_rows
FROM fact_rows f JOIN stg_invoice i ON f.InvoiceId = i.InvoiceId
GROUP BY 1, 2
