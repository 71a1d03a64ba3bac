-- The dim_albums table.
SELECT * FROM dim_albums
