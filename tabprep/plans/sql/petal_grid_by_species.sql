-- Grid counts of petal length against petal width per species, ten equal
-- bins per axis over the flowers that have both measures.
WITH used AS (
  SELECT species,
         CASE WHEN isnan(petal_length) THEN NULL ELSE petal_length END AS petal_length,
         CASE WHEN isnan(petal_width) THEN NULL ELSE petal_width END AS petal_width
  FROM flowers
),
present AS (SELECT * FROM used WHERE petal_length IS NOT NULL AND petal_width IS NOT NULL),
lim AS (SELECT min(petal_length) AS x0, max(petal_length) AS x1, min(petal_width) AS y0, max(petal_width) AS y1 FROM present),
b AS (
  SELECT species,
         CASE WHEN x1 = x0 THEN 0 ELSE least(floor((petal_length - x0) / ((x1 - x0) / 10)), 9) END::INTEGER AS x_bin,
         CASE WHEN y1 = y0 THEN 0 ELSE least(floor((petal_width - y0) / ((y1 - y0) / 10)), 9) END::INTEGER AS y_bin
  FROM present, lim
)
SELECT species, x_bin, y_bin, count(*) AS num_rows FROM b GROUP BY ALL
