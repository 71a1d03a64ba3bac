-- Distinct known tracks and revenue of each playlist.
WITH pairs AS (
  SELECT DISTINCT pt.PlaylistId, pt.TrackId FROM stg_playlist_track pt
  WHERE pt.TrackId IN (SELECT TrackId FROM stg_track)
)
SELECT p.PlaylistId, p.Name AS playlist_name,
       CAST((SELECT count(*) FROM pairs WHERE pairs.PlaylistId = p.PlaylistId) AS BIGINT) AS tracks,
       CAST((SELECT sum(f.Total) FROM pairs JOIN fact_rows f ON f.dim_tracks_trackId = pairs.TrackId
             WHERE pairs.PlaylistId = p.PlaylistId) AS DECIMAL(38,2)) AS revenue
FROM stg_playlist p
