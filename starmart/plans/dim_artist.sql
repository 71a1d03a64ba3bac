-- The dim_artist table.
SELECT * FROM dim_artist
