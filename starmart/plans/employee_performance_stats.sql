-- Sales and revenue per employee, numbered by employee id.
WITH sold AS (
  SELECT employeeId, count(*) AS n, sum(Total) AS revenue FROM fact_rows GROUP BY employeeId
), staff AS (
  SELECT *, row_number() OVER (ORDER BY employeeId) AS place FROM dim_employees
)
SELECT CAST(place AS BIGINT) AS Employee_ID, employee_age AS Age, employee_nationality AS Nationality,
       CAST(ifnull(n, 0) AS BIGINT) AS Total_Interactions, CAST(revenue AS DECIMAL(38,2)) AS Total_Revenue
FROM staff LEFT JOIN sold USING (employeeId)
