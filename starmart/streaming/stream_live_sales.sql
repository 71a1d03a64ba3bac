-- Sales per clock hour of the invoice.
SELECT date_trunc('hour', InvoiceDate) AS hour, count(*) AS sales_rows, CAST(sum(Quantity) AS BIGINT) AS units,
       CAST(sum(fact_rows.Total) AS DECIMAL(38,2)) AS revenue
FROM fact_rows JOIN stg_invoice USING (InvoiceId) WHERE InvoiceDate IS NOT NULL GROUP BY 1
