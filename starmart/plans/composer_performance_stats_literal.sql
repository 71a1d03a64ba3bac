-- The composer report over the literal fact: sales counted once per literal row,
-- revenue and mean over every track listing.
WITH sold AS (
  SELECT a.track_author AS Composer, count(*) AS sold
  FROM fact_literal f
  JOIN (SELECT DISTINCT trackId, track_author FROM dim_tracks WHERE track_author IS NOT NULL) a
    ON f.dim_tracks_trackId = a.trackId
  GROUP BY a.track_author
), money AS (
  SELECT t.track_author AS Composer,
         CAST(sum(f.Total) AS DECIMAL(38,2)) AS Total_Revenue,
         CAST(sum(f.Total) * 100 AS HUGEINT) AS cents,
         CAST(count(f.Total) AS HUGEINT) AS n
  FROM fact_literal f JOIN dim_tracks t ON f.dim_tracks_trackId = t.trackId
  WHERE t.track_author IS NOT NULL
  GROUP BY t.track_author
)
SELECT s.Composer, CAST(s.sold AS DECIMAL(38,0)) AS Total_Tracks_Sold, m.Total_Revenue,
       CASE WHEN m.n > 0 THEN CAST(CAST(sign(m.cents) * ((2 * abs(m.cents) + m.n) // (2 * m.n))
                                        AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END
         AS Avg_Revenue_Per_Track
FROM sold s JOIN money m ON s.Composer = m.Composer
