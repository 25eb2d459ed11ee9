-- Each archived delivery that has a location, once.
SELECT DISTINCT * FROM labelled_observations WHERE location IS NOT NULL
