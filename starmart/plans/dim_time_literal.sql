-- The dim_time_literal table.
SELECT * FROM dim_time_literal
