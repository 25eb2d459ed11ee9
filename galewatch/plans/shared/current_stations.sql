-- Each station's newest directory entry, and whether that places it on the globe.
SELECT *, coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS placed
FROM station_directory
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY entry_id DESC) = 1
