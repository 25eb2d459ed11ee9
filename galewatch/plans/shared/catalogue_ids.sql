-- One id per catalogue line that names a station.
SELECT regexp_extract(text, '=([A-Za-z0-9]+)', 1) AS station_id
FROM (SELECT trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS text FROM station_catalogue)
WHERE regexp_full_match(text, 'stations\[\]=[A-Za-z0-9]+&?')
