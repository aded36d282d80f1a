WITH cur AS (SELECT * FROM wine_samples WHERE ingested_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' QUALIFY ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY ingested_at DESC, batch_id DESC, winery_id DESC NULLS LAST, wine_type DESC NULLS LAST, vintage DESC NULLS LAST, fixed_acidity DESC NULLS LAST, volatile_acidity DESC NULLS LAST, citric_acid DESC NULLS LAST, residual_sugar DESC NULLS LAST, chlorides DESC NULLS LAST, free_sulfur_dioxide DESC NULLS LAST, total_sulfur_dioxide DESC NULLS LAST, density DESC NULLS LAST, ph DESC NULLS LAST, sulphates DESC NULLS LAST, alcohol DESC NULLS LAST, quality DESC NULLS LAST, split DESC NULLS LAST, measured_at DESC NULLS LAST) = 1)
SELECT sample_id, split, quality AS label, [alcohol::DOUBLE, sulphates::DOUBLE, ph::DOUBLE, density::DOUBLE, free_sulfur_dioxide::DOUBLE, total_sulfur_dioxide::DOUBLE, chlorides::DOUBLE, residual_sugar::DOUBLE, citric_acid::DOUBLE, volatile_acidity::DOUBLE, fixed_acidity::DOUBLE] AS features
FROM cur
WHERE quality IS NOT NULL
  AND NOT isnan(alcohol)
  AND NOT isnan(sulphates)
  AND NOT isnan(ph)
  AND NOT isnan(density)
  AND NOT isnan(free_sulfur_dioxide)
  AND NOT isnan(total_sulfur_dioxide)
  AND NOT isnan(chlorides)
  AND NOT isnan(residual_sugar)
  AND NOT isnan(citric_acid)
  AND NOT isnan(volatile_acidity)
  AND NOT isnan(fixed_acidity)
