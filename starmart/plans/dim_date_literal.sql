-- The dim_date_literal table.
SELECT * FROM dim_date_literal
