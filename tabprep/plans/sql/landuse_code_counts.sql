-- Frequency of each county land-use code text exactly as stored.
SELECT propertycountylandusecode AS value, count(*) AS num_rows,
       (row_number() OVER (ORDER BY count(*) DESC, propertycountylandusecode COLLATE "binary" ASC))::INTEGER AS rank
FROM properties WHERE propertycountylandusecode IS NOT NULL
GROUP BY propertycountylandusecode
