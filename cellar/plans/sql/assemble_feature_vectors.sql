SELECT request_id, arrived_at, [measurements.alcohol, measurements.sulphates, measurements.ph, measurements.density, measurements.free_sulfur_dioxide, measurements.total_sulfur_dioxide, measurements.chlorides, measurements.residual_sugar, measurements.citric_acid, measurements.volatile_acidity, measurements.fixed_acidity] AS features
FROM score_requests
WHERE measurements IS NOT NULL
  AND NOT isnan(measurements.alcohol)
  AND NOT isnan(measurements.sulphates)
  AND NOT isnan(measurements.ph)
  AND NOT isnan(measurements.density)
  AND NOT isnan(measurements.free_sulfur_dioxide)
  AND NOT isnan(measurements.total_sulfur_dioxide)
  AND NOT isnan(measurements.chlorides)
  AND NOT isnan(measurements.residual_sugar)
  AND NOT isnan(measurements.citric_acid)
  AND NOT isnan(measurements.volatile_acidity)
  AND NOT isnan(measurements.fixed_acidity)
