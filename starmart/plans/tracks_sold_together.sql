-- Pairs of tracks on common invoices, with lift.
WITH held AS (
  SELECT DISTINCT InvoiceId, dim_tracks_trackId AS track FROM fact_rows
), counts AS (
  SELECT track, count(*) AS n FROM held GROUP BY track
), pairs AS (
  SELECT a.track AS track_a, b.track AS track_b, count(*) AS invoices
  FROM held a JOIN held b ON a.InvoiceId = b.InvoiceId AND a.track < b.track GROUP BY 1, 2
)
SELECT track_a, track_b, invoices, a.n AS invoices_a, b.n AS invoices_b,
       CAST(invoices AS DOUBLE) * (SELECT count(DISTINCT InvoiceId) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN counts a ON a.track = track_a JOIN counts b ON b.track = track_b
