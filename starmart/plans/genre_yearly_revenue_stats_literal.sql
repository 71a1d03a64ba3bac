-- Revenue per genre name and calendar year over the literal fact.
WITH years AS (
  SELECT dateId, year FROM dim_date_literal
), sold AS (
  SELECT dim_tracks_trackId AS id, year, sum(Total) AS revenue FROM fact_literal NATURAL JOIN years GROUP BY id, year
), shares AS (
  SELECT trackId AS id, count(*) AS times FROM dim_tracks GROUP BY id
)
SELECT (SELECT any_value(genre_name) FROM dim_genres WHERE genreId = dim_genre_genreId) AS Genre, year AS Year,
       CAST(sum(revenue * times) AS DECIMAL(38,2)) AS Total_Revenue
FROM sold NATURAL JOIN shares JOIN dim_track_genre ON dim_track_trackId = id
GROUP BY ALL
