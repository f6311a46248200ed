-- Point count and mean coordinates per postal prefix.
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS points,
       avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM raw_geolocation GROUP BY 1
