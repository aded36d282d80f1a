WITH current_rows AS (
  SELECT * FROM wine_samples WHERE split IN ('train', 'validation', 'test')
  QUALIFY ROW_NUMBER() OVER (PARTITION BY sample_id, split ORDER BY ingested_at DESC, batch_id DESC, winery_id DESC NULLS LAST, wine_type DESC NULLS LAST, vintage DESC NULLS LAST, fixed_acidity DESC NULLS LAST, volatile_acidity DESC NULLS LAST, citric_acid DESC NULLS LAST, residual_sugar DESC NULLS LAST, chlorides DESC NULLS LAST, free_sulfur_dioxide DESC NULLS LAST, total_sulfur_dioxide DESC NULLS LAST, density DESC NULLS LAST, ph DESC NULLS LAST, sulphates DESC NULLS LAST, alcohol DESC NULLS LAST, quality DESC NULLS LAST, measured_at DESC NULLS LAST) = 1
),
usable AS (
  SELECT sample_id, split, [alcohol::DOUBLE, sulphates::DOUBLE, ph::DOUBLE, density::DOUBLE, free_sulfur_dioxide::DOUBLE, total_sulfur_dioxide::DOUBLE, chlorides::DOUBLE, residual_sugar::DOUBLE, citric_acid::DOUBLE, volatile_acidity::DOUBLE, fixed_acidity::DOUBLE] AS x
  FROM current_rows
  WHERE quality BETWEEN 0 AND 10
  AND isfinite(alcohol)
  AND isfinite(sulphates)
  AND isfinite(ph)
  AND isfinite(density)
  AND isfinite(free_sulfur_dioxide)
  AND isfinite(total_sulfur_dioxide)
  AND isfinite(chlorides)
  AND isfinite(residual_sugar)
  AND isfinite(citric_acid)
  AND isfinite(volatile_acidity)
  AND isfinite(fixed_acidity)
),
splits AS (SELECT unnest(['train', 'validation', 'test']) AS split),
pairs AS (SELECT a.split, b.split AS other_split FROM splits a, splits b WHERE a.split <> b.split),
flagged AS (
  SELECT p.split, p.other_split, u.sample_id,
         (u.sample_id, p.other_split) IN (SELECT (sample_id, split) FROM usable) AS same_sample,
         (u.x, p.other_split) IN (SELECT (x, split) FROM usable) AS same_features
  FROM pairs p JOIN usable u ON u.split = p.split
)
SELECT p.split, p.other_split, count(f.sample_id) AS rows,
       count(*) FILTER (same_sample) AS shared_samples,
       count(*) FILTER (same_features) AS shared_features,
       count(*) FILTER (same_sample OR same_features) AS leaked
FROM pairs p LEFT JOIN flagged f ON f.split = p.split AND f.other_split = p.other_split
GROUP BY ALL
