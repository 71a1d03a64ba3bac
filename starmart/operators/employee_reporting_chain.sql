-- Every manager above each employee, following ReportsTo until a null, unknown or repeated id.
WITH RECURSIVE links AS (
  SELECT e.EmployeeId AS src, e.ReportsTo AS dst FROM stg_employee e
  WHERE e.ReportsTo IN (SELECT EmployeeId FROM stg_employee)
), chain(employeeId, managerId, depth, path) AS (
  SELECT src, dst, 1, [src] FROM links WHERE dst <> src
  UNION ALL
  SELECT c.employeeId, l.dst, c.depth + 1, list_append(c.path, c.managerId)
  FROM chain c JOIN links l ON c.managerId = l.src
  WHERE NOT list_contains(list_append(c.path, c.managerId), l.dst)
)
SELECT employeeId, managerId, CAST(depth AS BIGINT) AS depth FROM chain
