-- The dim_tracks table.
SELECT * FROM dim_tracks
