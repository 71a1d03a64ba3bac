-- Sales per composer: each track's sums once, times the dimension rows that list it under that composer.
WITH sums AS (
  SELECT dim_tracks_trackId AS id, count(*) AS sold, count(Total) AS priced, sum(Total) AS money FROM fact_rows GROUP BY id
), listings AS (
  SELECT trackId AS id, track_author AS who, count(*) AS times FROM dim_tracks WHERE track_author IS NOT NULL GROUP BY ALL
), composers AS (
  SELECT who, CAST(sum(sold) AS BIGINT) AS sold, CAST(sum(priced * times) AS HUGEINT) AS priced, sum(money * times) AS money
  FROM sums JOIN listings USING (id) GROUP BY who
)
SELECT who AS Composer, sold AS Total_Tracks_Sold, CAST(money AS DECIMAL(38,2)) AS Total_Revenue,
       CASE WHEN priced > 0 THEN CAST(CAST(sign(money) * ((CAST(abs(money) * 200 AS HUGEINT) + priced) // (2 * priced))
                                           AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS Avg_Revenue_Per_Track
FROM composers
