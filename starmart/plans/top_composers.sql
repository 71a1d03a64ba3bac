-- The ten composer rows with the highest revenue.
WITH c AS (
  SELECT t.track_author AS Composer, CAST(count(DISTINCT f.salesId) AS BIGINT) AS Total_Tracks_Sold,
         CAST(sum(f.Total) AS DECIMAL(38,2)) AS Total_Revenue,
         CAST(sum(f.Total) * 100 AS HUGEINT) AS cents, CAST(count(f.Total) AS HUGEINT) AS n
  FROM fact_sales f JOIN dim_tracks t ON f.dim_tracks_trackId = t.trackId
  WHERE t.track_author IS NOT NULL GROUP BY t.track_author
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY Total_Revenue DESC NULLS FIRST, Composer) AS BIGINT) AS rank,
       Composer, Total_Tracks_Sold, Total_Revenue,
       CASE WHEN n > 0 THEN CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38,0))
                                 * 0.01 AS DECIMAL(38,2)) END AS Avg_Revenue_Per_Track
FROM c ORDER BY Total_Revenue DESC NULLS FIRST, Composer LIMIT 10
