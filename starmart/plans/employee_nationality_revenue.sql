-- Units, revenue and sale rows per support-employee nationality and year.
SELECT e.employee_nationality, d.year, CAST(sum(f.Quantity) AS BIGINT) AS units,
       CAST(sum(f.Total) AS DECIMAL(38,2)) AS revenue, CAST(count(*) AS BIGINT) AS sales_rows
FROM fact_rows f LEFT JOIN dim_employees e ON f.employeeId = e.employeeId
LEFT JOIN dim_date d ON f.dateId = d.dateId
GROUP BY 1, 2
