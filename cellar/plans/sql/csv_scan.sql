SELECT sample_id, quality AS label, [alcohol::DOUBLE, sulphates::DOUBLE, ph::DOUBLE, density::DOUBLE, free_sulfur_dioxide::DOUBLE, total_sulfur_dioxide::DOUBLE, chlorides::DOUBLE, residual_sugar::DOUBLE, citric_acid::DOUBLE, volatile_acidity::DOUBLE, fixed_acidity::DOUBLE] AS features
FROM wine_samples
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
