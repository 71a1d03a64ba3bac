-- Staged tracks without any sale in the fact.
SELECT TrackId, Name, AlbumId, GenreId FROM stg_track
WHERE TrackId NOT IN (SELECT dim_tracks_trackId FROM fact_rows)
