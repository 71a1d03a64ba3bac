-- Revenue and sale rows per support employee and calendar month.
SELECT f.employeeId, d.year, d.month, CAST(count(*) AS BIGINT) AS sales_rows,
       CAST(sum(f.Total) AS DECIMAL(38,2)) AS revenue
FROM fact_rows f JOIN dim_date d ON f.dateId = d.dateId
WHERE f.employeeId IS NOT NULL
GROUP BY f.employeeId, d.year, d.month
