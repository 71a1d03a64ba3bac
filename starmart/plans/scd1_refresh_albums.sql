-- Type-1 album refresh from the newer extract; ambiguous incoming ids are rejected.
WITH inc AS (SELECT DISTINCT AlbumId, Title AS album_title, ArtistId AS artistId FROM stg_album_revision),
ok AS (SELECT * FROM inc WHERE AlbumId IN (SELECT AlbumId FROM inc GROUP BY AlbumId HAVING count(*) = 1))
SELECT DISTINCT * FROM (
  SELECT * FROM ok
  UNION ALL SELECT * FROM dim_albums WHERE AlbumId NOT IN (SELECT AlbumId FROM ok)
)
