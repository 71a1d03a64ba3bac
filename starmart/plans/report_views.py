"""The five reports as SQL views over a saved star.

Views are catalog objects, so they are defined in SQL over the saved star
tables and re-evaluated on every read. They follow the same plan shapes as
``starmart.plans.reports``: the fact is aggregated per join key before it
meets any dimension. The literal star stores its fact as weighted lines
(column ``w``), so its views sum ``w``-weighted measures.
"""

from __future__ import annotations

REPORT_NAMES = (
    "genre_track_sales_stats", "employee_performance_stats", "customer_engagement_stats",
    "composer_performance_stats", "genre_yearly_revenue_stats",
)

_CONFORMED = {
    "rows": "count(1)",
    "units": "sum(Quantity)",
    "revenue": "sum(Total)",
    "nonnull": "count(Total)",
    "count_type": "BIGINT",
}

_WEIGHTED = {
    "rows": "sum(w)",
    "units": "sum(Quantity * w)",
    "revenue": "sum(Total * w)",
    "nonnull": "sum(CASE WHEN Total IS NOT NULL THEN w END)",
    "count_type": "DECIMAL(38,0)",
}

_TEMPLATES = {
    "genre_track_sales_stats": """
SELECT g.genre_name AS Genre, t.track_name AS Track,
       CAST(sum(p.units) AS {count_type}) AS Total_Sales,
       CAST(sum(p.revenue) AS DECIMAL(38,2)) AS Total_Revenue
FROM (SELECT dim_tracks_trackId AS trackId, {units} AS units, {revenue} AS revenue
      FROM {star}.fact_sales GROUP BY dim_tracks_trackId) p
JOIN {star}.dim_tracks t ON p.trackId = t.trackId
JOIN {star}.dim_track_genre tg ON t.trackId = tg.dim_track_trackId
JOIN {star}.dim_genres g ON tg.dim_genre_genreId = g.genreId
GROUP BY g.genre_name, t.track_name
ORDER BY Total_Revenue DESC NULLS FIRST, Genre, Track
""",
    # numbered within ranges of ids, whose sizes are summed, so no task sorts all employees
    "employee_performance_stats": """
WITH staff AS (SELECT *, employeeId DIV 100000 AS span FROM {star}.dim_employees),
     spans AS (SELECT span, sum(count(1)) OVER (ORDER BY span NULLS LAST) - count(1) AS earlier
               FROM staff GROUP BY span),
     sales AS (SELECT employeeId, {rows} AS n, {revenue} AS revenue
               FROM {star}.fact_sales WHERE employeeId IS NOT NULL GROUP BY employeeId)
SELECT CAST(spans.earlier + row_number() OVER (PARTITION BY staff.span ORDER BY staff.employeeId)
            AS BIGINT) AS Employee_ID,
       staff.employee_age AS Age, staff.employee_nationality AS Nationality,
       CAST(coalesce(sales.n, 0) AS {count_type}) AS Total_Interactions,
       CAST(sales.revenue AS DECIMAL(38,2)) AS Total_Revenue
FROM staff JOIN spans ON staff.span <=> spans.span LEFT JOIN sales USING (employeeId)
ORDER BY Employee_ID
""",
    "customer_engagement_stats": """
SELECT c.customerId AS Customer_ID, c.customer_nationality AS Nationality,
       CAST(sum(p.n) AS {count_type}) AS Total_Purchases,
       CAST(sum(p.revenue) AS DECIMAL(38,2)) AS Total_Spending
FROM (SELECT customerId, {rows} AS n, {revenue} AS revenue
      FROM {star}.fact_sales GROUP BY customerId) p
JOIN {star}.dim_customers c ON p.customerId = c.customerId
GROUP BY c.customerId, c.customer_nationality
ORDER BY Total_Spending DESC NULLS FIRST, Customer_ID
""",
    "composer_performance_stats": """
SELECT Composer, Total_Tracks_Sold, Total_Revenue,
       CASE WHEN nn > 0 THEN CAST(
         (CASE WHEN cents < 0 THEN -1 ELSE 1 END)
         * CAST((CAST(abs(cents) * 2 + nn AS DECIMAL(38,0))
                 - CAST(abs(cents) * 2 + nn AS DECIMAL(38,0)) % CAST(nn * 2 AS DECIMAL(38,0)))
                / CAST(nn * 2 AS DECIMAL(38,0)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END
         AS Avg_Revenue_Per_Track
FROM (
  SELECT l.track_author AS Composer,
         CAST(sum(p.n) AS {count_type}) AS Total_Tracks_Sold,
         CAST(sum(p.revenue * l.k) AS DECIMAL(38,2)) AS Total_Revenue,
         CAST(sum(p.revenue * l.k) * 100 AS DECIMAL(38,0)) AS cents,
         CAST(sum(p.nonnull * l.k) AS DECIMAL(38,0)) AS nn
  FROM (SELECT dim_tracks_trackId AS trackId, {rows} AS n, {revenue} AS revenue,
               {nonnull} AS nonnull
        FROM {star}.fact_sales GROUP BY dim_tracks_trackId) p
  JOIN (SELECT trackId, track_author, CAST(count(1) AS DECIMAL(20,0)) AS k
        FROM {star}.dim_tracks WHERE track_author IS NOT NULL
        GROUP BY trackId, track_author) l
    ON p.trackId = l.trackId
  GROUP BY l.track_author
)
ORDER BY Total_Revenue DESC NULLS FIRST, Composer
""",
    "genre_yearly_revenue_stats": """
SELECT g.genre_name AS Genre, CAST(p.year AS BIGINT) AS Year,
       CAST(sum(p.revenue) AS DECIMAL(38,2)) AS Total_Revenue
FROM (SELECT f.trackId, d.year, sum(f.revenue) AS revenue
      FROM (SELECT dim_tracks_trackId AS trackId, dateId, {revenue} AS revenue
            FROM {star}.fact_sales WHERE dateId IS NOT NULL
            GROUP BY dim_tracks_trackId, dateId) f
      JOIN {star}.dim_date d ON f.dateId = d.dateId
      GROUP BY f.trackId, d.year) p
JOIN {star}.dim_tracks t ON p.trackId = t.trackId
JOIN {star}.dim_track_genre tg ON t.trackId = tg.dim_track_trackId
JOIN {star}.dim_genres g ON tg.dim_genre_genreId = g.genreId
GROUP BY g.genre_name, p.year
ORDER BY Year ASC NULLS LAST, Total_Revenue DESC NULLS FIRST, Genre
""",
}


def view_sql(report: str, star_namespace: str, weighted: bool = False) -> str:
    """The SELECT of one report view over the star in ``star_namespace``."""
    params = dict(_WEIGHTED if weighted else _CONFORMED, star=star_namespace)
    return _TEMPLATES[report].format(**params).strip()
