-- Row counts of the eleven conformed star tables.
SELECT 'dim_albums' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_albums
UNION ALL SELECT 'dim_artist', count(*) FROM dim_artist
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_employees', count(*) FROM dim_employees
UNION ALL SELECT 'dim_track_genre', count(*) FROM dim_track_genre
UNION ALL SELECT 'dim_tracks', count(*) FROM dim_tracks
UNION ALL SELECT 'dim_genres', count(*) FROM dim_genres
UNION ALL SELECT 'dim_addresses', count(*) FROM dim_addresses
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*) FROM fact_rows
