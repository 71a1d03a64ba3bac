-- Revenue of each employee's own customers and of their whole team.
WITH RECURSIVE links AS (
  SELECT e.EmployeeId AS src, e.ReportsTo AS dst FROM stg_employee e
  WHERE e.ReportsTo IN (SELECT EmployeeId FROM stg_employee)
), chain(employeeId, managerId, depth, path) AS (
  SELECT src, dst, 1, [src] FROM links WHERE dst <> src
  UNION ALL
  SELECT c.employeeId, l.dst, c.depth + 1, list_append(c.path, c.managerId)
  FROM chain c JOIN links l ON c.managerId = l.src
  WHERE NOT list_contains(list_append(c.path, c.managerId), l.dst)
), members AS (
  SELECT EmployeeId AS managerId, EmployeeId AS employeeId FROM stg_employee
  UNION ALL SELECT managerId, employeeId FROM chain
), direct AS (
  SELECT employeeId, sum(Total) AS rev FROM fact_rows WHERE employeeId IS NOT NULL GROUP BY employeeId
)
SELECT m.managerId AS employeeId, CAST(count(*) AS BIGINT) AS team_size,
       CAST((SELECT d.rev FROM direct d WHERE d.employeeId = m.managerId) AS DECIMAL(38,2)) AS direct_revenue,
       CAST(sum(d.rev) AS DECIMAL(38,2)) AS team_revenue
FROM members m LEFT JOIN direct d ON m.employeeId = d.employeeId
GROUP BY m.managerId
