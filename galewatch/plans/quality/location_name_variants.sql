WITH spellings AS (
  SELECT location, count(*) AS observations,
      trim(regexp_replace(lower(nfc_normalize(location)), ' +', ' ', 'g'), ' ') AS folded
  FROM located_deliveries
  GROUP BY location)
SELECT location, first(location) OVER (PARTITION BY folded ORDER BY observations DESC, location) AS canonical,
    observations
FROM spellings
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY folded) > 1
