-- The dim_genres table.
SELECT * FROM dim_genres
