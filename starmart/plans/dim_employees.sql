-- The dim_employees table.
SELECT * FROM dim_employees
