WITH t AS (
  SELECT quality AS label, alcohol, sulphates, ph, density, free_sulfur_dioxide, total_sulfur_dioxide, chlorides, residual_sugar, citric_acid, volatile_acidity, fixed_acidity
  FROM (SELECT * FROM wine_samples WHERE split = 'train' QUALIFY ROW_NUMBER() OVER (PARTITION BY sample_id, split ORDER BY ingested_at DESC, batch_id DESC, winery_id DESC NULLS LAST, wine_type DESC NULLS LAST, vintage DESC NULLS LAST, fixed_acidity DESC NULLS LAST, volatile_acidity DESC NULLS LAST, citric_acid DESC NULLS LAST, residual_sugar DESC NULLS LAST, chlorides DESC NULLS LAST, free_sulfur_dioxide DESC NULLS LAST, total_sulfur_dioxide DESC NULLS LAST, density DESC NULLS LAST, ph DESC NULLS LAST, sulphates DESC NULLS LAST, alcohol DESC NULLS LAST, quality DESC NULLS LAST, measured_at DESC NULLS LAST) = 1)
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
st AS (
  SELECT min(alcohol::DOUBLE) AS lo_alcohol, max(alcohol::DOUBLE) AS hi_alcohol,
         min(sulphates::DOUBLE) AS lo_sulphates, max(sulphates::DOUBLE) AS hi_sulphates,
         min(ph::DOUBLE) AS lo_ph, max(ph::DOUBLE) AS hi_ph,
         min(density::DOUBLE) AS lo_density, max(density::DOUBLE) AS hi_density,
         min(free_sulfur_dioxide::DOUBLE) AS lo_free_sulfur_dioxide, max(free_sulfur_dioxide::DOUBLE) AS hi_free_sulfur_dioxide,
         min(total_sulfur_dioxide::DOUBLE) AS lo_total_sulfur_dioxide, max(total_sulfur_dioxide::DOUBLE) AS hi_total_sulfur_dioxide,
         min(chlorides::DOUBLE) AS lo_chlorides, max(chlorides::DOUBLE) AS hi_chlorides,
         min(residual_sugar::DOUBLE) AS lo_residual_sugar, max(residual_sugar::DOUBLE) AS hi_residual_sugar,
         min(citric_acid::DOUBLE) AS lo_citric_acid, max(citric_acid::DOUBLE) AS hi_citric_acid,
         min(volatile_acidity::DOUBLE) AS lo_volatile_acidity, max(volatile_acidity::DOUBLE) AS hi_volatile_acidity,
         min(fixed_acidity::DOUBLE) AS lo_fixed_acidity, max(fixed_acidity::DOUBLE) AS hi_fixed_acidity
  FROM t
),
firsts AS (
  SELECT * FROM score_requests
  QUALIFY ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY arrived_at ASC) = 1
),
o AS (
  SELECT request_id, model_id, list_filter([
    CASE WHEN measurements.alcohol IS NOT NULL AND NOT isnan(measurements.alcohol) AND (measurements.alcohol < lo_alcohol OR measurements.alcohol > hi_alcohol) THEN 'alcohol' END,
    CASE WHEN measurements.sulphates IS NOT NULL AND NOT isnan(measurements.sulphates) AND (measurements.sulphates < lo_sulphates OR measurements.sulphates > hi_sulphates) THEN 'sulphates' END,
    CASE WHEN measurements.ph IS NOT NULL AND NOT isnan(measurements.ph) AND (measurements.ph < lo_ph OR measurements.ph > hi_ph) THEN 'ph' END,
    CASE WHEN measurements.density IS NOT NULL AND NOT isnan(measurements.density) AND (measurements.density < lo_density OR measurements.density > hi_density) THEN 'density' END,
    CASE WHEN measurements.free_sulfur_dioxide IS NOT NULL AND NOT isnan(measurements.free_sulfur_dioxide) AND (measurements.free_sulfur_dioxide < lo_free_sulfur_dioxide OR measurements.free_sulfur_dioxide > hi_free_sulfur_dioxide) THEN 'free_sulfur_dioxide' END,
    CASE WHEN measurements.total_sulfur_dioxide IS NOT NULL AND NOT isnan(measurements.total_sulfur_dioxide) AND (measurements.total_sulfur_dioxide < lo_total_sulfur_dioxide OR measurements.total_sulfur_dioxide > hi_total_sulfur_dioxide) THEN 'total_sulfur_dioxide' END,
    CASE WHEN measurements.chlorides IS NOT NULL AND NOT isnan(measurements.chlorides) AND (measurements.chlorides < lo_chlorides OR measurements.chlorides > hi_chlorides) THEN 'chlorides' END,
    CASE WHEN measurements.residual_sugar IS NOT NULL AND NOT isnan(measurements.residual_sugar) AND (measurements.residual_sugar < lo_residual_sugar OR measurements.residual_sugar > hi_residual_sugar) THEN 'residual_sugar' END,
    CASE WHEN measurements.citric_acid IS NOT NULL AND NOT isnan(measurements.citric_acid) AND (measurements.citric_acid < lo_citric_acid OR measurements.citric_acid > hi_citric_acid) THEN 'citric_acid' END,
    CASE WHEN measurements.volatile_acidity IS NOT NULL AND NOT isnan(measurements.volatile_acidity) AND (measurements.volatile_acidity < lo_volatile_acidity OR measurements.volatile_acidity > hi_volatile_acidity) THEN 'volatile_acidity' END,
    CASE WHEN measurements.fixed_acidity IS NOT NULL AND NOT isnan(measurements.fixed_acidity) AND (measurements.fixed_acidity < lo_fixed_acidity OR measurements.fixed_acidity > hi_fixed_acidity) THEN 'fixed_acidity' END
  ], lambda x: x IS NOT NULL) AS features_out
  FROM firsts CROSS JOIN st
)
SELECT request_id, model_id, features_out, len(features_out)::INTEGER AS out_count
FROM o WHERE len(features_out) > 0
