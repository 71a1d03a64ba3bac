-- Listed rows, distinct and unknown tracks and playing time of each playlist.
WITH d AS (
  SELECT pt.PlaylistId, pt.TrackId, count(*) AS c,
         max(CASE WHEN t.TrackId IS NULL THEN 1 ELSE 0 END) AS unknown, max(t.Milliseconds) AS ms
  FROM stg_playlist_track pt LEFT JOIN stg_track t ON pt.TrackId = t.TrackId
  GROUP BY pt.PlaylistId, pt.TrackId
)
SELECT p.PlaylistId,
       CAST(coalesce(sum(d.c), 0) AS BIGINT) AS listed_rows,
       CAST(count(d.TrackId) AS BIGINT) AS distinct_tracks,
       CAST(coalesce(sum(d.unknown), 0) AS BIGINT) AS unknown_tracks,
       CAST(sum(d.ms) AS BIGINT) AS total_milliseconds
FROM stg_playlist p LEFT JOIN d ON p.PlaylistId = d.PlaylistId
GROUP BY p.PlaylistId
