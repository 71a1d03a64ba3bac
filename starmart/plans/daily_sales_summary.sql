-- Sale rows, units, revenue and distinct buyers per calendar date.
SELECT d.date, CAST(count(*) AS BIGINT) AS sales_rows, CAST(sum(f.Quantity) AS BIGINT) AS units,
       CAST(sum(f.Total) AS DECIMAL(38,2)) AS revenue, CAST(count(DISTINCT f.customerId) AS BIGINT) AS customers
FROM fact_rows f JOIN dim_date d ON f.dateId = d.dateId
GROUP BY d.date
