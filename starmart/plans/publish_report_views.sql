-- Rows each of the five report views returns.
SELECT 'genre_track_sales_stats' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT g.genre_name, t.track_name FROM fact_rows f
  JOIN dim_tracks t ON f.dim_tracks_trackId = t.trackId
  JOIN dim_track_genre tg ON t.trackId = tg.dim_track_trackId
  JOIN dim_genres g ON tg.dim_genre_genreId = g.genreId GROUP BY 1, 2)
UNION ALL SELECT 'employee_performance_stats', count(*) FROM dim_employees
UNION ALL SELECT 'customer_engagement_stats', count(*) FROM (
  SELECT DISTINCT c.customerId, c.customer_nationality FROM fact_rows f JOIN dim_customers c ON f.customerId = c.customerId)
UNION ALL SELECT 'composer_performance_stats', count(*) FROM (
  SELECT DISTINCT t.track_author FROM fact_rows f JOIN dim_tracks t ON f.dim_tracks_trackId = t.trackId
  WHERE t.track_author IS NOT NULL)
UNION ALL SELECT 'genre_yearly_revenue_stats', count(*) FROM (
  SELECT g.genre_name, d.year FROM fact_rows f
  JOIN dim_tracks t ON f.dim_tracks_trackId = t.trackId
  JOIN dim_track_genre tg ON t.trackId = tg.dim_track_trackId
  JOIN dim_genres g ON tg.dim_genre_genreId = g.genreId
  JOIN dim_date d ON f.dateId = d.dateId GROUP BY 1, 2)
