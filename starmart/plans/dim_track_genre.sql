-- The dim_track_genre table.
SELECT * FROM dim_track_genre
