-- Moves from each genre to those of the customer's next day of discovery.
WITH found AS (
  SELECT customerId, dim_genre_genreId AS id, min(date) AS date
  FROM fact_rows JOIN dim_date USING (dateId) JOIN dim_track_genre ON dim_tracks_trackId = dim_track_trackId
  GROUP BY ALL
), steps AS (
  SELECT *, dense_rank() OVER (PARTITION BY customerId ORDER BY date) AS step FROM found
)
SELECT a.id AS from_id, b.id AS to_id, ga.genre_name AS from_genre, gb.genre_name AS to_genre, count(*) AS customers,
       count(*) / (SELECT count(*) FROM found f WHERE f.id = a.id) AS share, avg(b.date - a.date) AS avg_days
FROM steps a JOIN steps b ON a.customerId = b.customerId AND b.step = a.step + 1
JOIN dim_genres ga ON ga.genreId = a.id JOIN dim_genres gb ON gb.genreId = b.id
GROUP BY a.id, b.id, ga.genre_name, gb.genre_name
