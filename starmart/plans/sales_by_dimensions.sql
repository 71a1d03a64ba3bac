-- Units, revenue and sale rows per customer nationality, year and quarter.
SELECT c.customer_nationality, d.year, d.quarter, CAST(sum(f.Quantity) AS BIGINT) AS units,
       CAST(sum(f.Total) AS DECIMAL(38,2)) AS revenue, CAST(count(*) AS BIGINT) AS sales_rows
FROM fact_rows f LEFT JOIN dim_customers c ON f.customerId = c.customerId
LEFT JOIN dim_date d ON f.dateId = d.dateId
GROUP BY 1, 2, 3
