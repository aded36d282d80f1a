WITH u AS (
  SELECT sample_id, split, quality AS label, alcohol, sulphates, ph, density, free_sulfur_dioxide, total_sulfur_dioxide, chlorides, residual_sugar, citric_acid, volatile_acidity, fixed_acidity
  FROM (SELECT * FROM wine_samples QUALIFY ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY ingested_at DESC, batch_id DESC, winery_id DESC NULLS LAST, wine_type DESC NULLS LAST, vintage DESC NULLS LAST, fixed_acidity DESC NULLS LAST, volatile_acidity DESC NULLS LAST, citric_acid DESC NULLS LAST, residual_sugar DESC NULLS LAST, chlorides DESC NULLS LAST, free_sulfur_dioxide DESC NULLS LAST, total_sulfur_dioxide DESC NULLS LAST, density DESC NULLS LAST, ph DESC NULLS LAST, sulphates DESC NULLS LAST, alcohol DESC NULLS LAST, quality DESC NULLS LAST, split DESC NULLS LAST, measured_at DESC NULLS LAST) = 1)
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
st AS (SELECT avg(alcohol::DOUBLE) AS m_alcohol, stddev_samp(alcohol::DOUBLE) AS s_alcohol, min(alcohol::DOUBLE) AS lo_alcohol, max(alcohol::DOUBLE) AS hi_alcohol, max(abs(alcohol::DOUBLE)) AS a_alcohol, avg(sulphates::DOUBLE) AS m_sulphates, stddev_samp(sulphates::DOUBLE) AS s_sulphates, min(sulphates::DOUBLE) AS lo_sulphates, max(sulphates::DOUBLE) AS hi_sulphates, max(abs(sulphates::DOUBLE)) AS a_sulphates, avg(ph::DOUBLE) AS m_ph, stddev_samp(ph::DOUBLE) AS s_ph, min(ph::DOUBLE) AS lo_ph, max(ph::DOUBLE) AS hi_ph, max(abs(ph::DOUBLE)) AS a_ph, avg(density::DOUBLE) AS m_density, stddev_samp(density::DOUBLE) AS s_density, min(density::DOUBLE) AS lo_density, max(density::DOUBLE) AS hi_density, max(abs(density::DOUBLE)) AS a_density, avg(free_sulfur_dioxide::DOUBLE) AS m_free_sulfur_dioxide, stddev_samp(free_sulfur_dioxide::DOUBLE) AS s_free_sulfur_dioxide, min(free_sulfur_dioxide::DOUBLE) AS lo_free_sulfur_dioxide, max(free_sulfur_dioxide::DOUBLE) AS hi_free_sulfur_dioxide, max(abs(free_sulfur_dioxide::DOUBLE)) AS a_free_sulfur_dioxide, avg(total_sulfur_dioxide::DOUBLE) AS m_total_sulfur_dioxide, stddev_samp(total_sulfur_dioxide::DOUBLE) AS s_total_sulfur_dioxide, min(total_sulfur_dioxide::DOUBLE) AS lo_total_sulfur_dioxide, max(total_sulfur_dioxide::DOUBLE) AS hi_total_sulfur_dioxide, max(abs(total_sulfur_dioxide::DOUBLE)) AS a_total_sulfur_dioxide, avg(chlorides::DOUBLE) AS m_chlorides, stddev_samp(chlorides::DOUBLE) AS s_chlorides, min(chlorides::DOUBLE) AS lo_chlorides, max(chlorides::DOUBLE) AS hi_chlorides, max(abs(chlorides::DOUBLE)) AS a_chlorides, avg(residual_sugar::DOUBLE) AS m_residual_sugar, stddev_samp(residual_sugar::DOUBLE) AS s_residual_sugar, min(residual_sugar::DOUBLE) AS lo_residual_sugar, max(residual_sugar::DOUBLE) AS hi_residual_sugar, max(abs(residual_sugar::DOUBLE)) AS a_residual_sugar, avg(citric_acid::DOUBLE) AS m_citric_acid, stddev_samp(citric_acid::DOUBLE) AS s_citric_acid, min(citric_acid::DOUBLE) AS lo_citric_acid, max(citric_acid::DOUBLE) AS hi_citric_acid, max(abs(citric_acid::DOUBLE)) AS a_citric_acid, avg(volatile_acidity::DOUBLE) AS m_volatile_acidity, stddev_samp(volatile_acidity::DOUBLE) AS s_volatile_acidity, min(volatile_acidity::DOUBLE) AS lo_volatile_acidity, max(volatile_acidity::DOUBLE) AS hi_volatile_acidity, max(abs(volatile_acidity::DOUBLE)) AS a_volatile_acidity, avg(fixed_acidity::DOUBLE) AS m_fixed_acidity, stddev_samp(fixed_acidity::DOUBLE) AS s_fixed_acidity, min(fixed_acidity::DOUBLE) AS lo_fixed_acidity, max(fixed_acidity::DOUBLE) AS hi_fixed_acidity, max(abs(fixed_acidity::DOUBLE)) AS a_fixed_acidity FROM u WHERE split = 'train')
SELECT sample_id, split, label, [
    CASE WHEN a_alcohol = 0 THEN alcohol::DOUBLE ELSE alcohol::DOUBLE / a_alcohol END,
    CASE WHEN a_sulphates = 0 THEN sulphates::DOUBLE ELSE sulphates::DOUBLE / a_sulphates END,
    CASE WHEN a_ph = 0 THEN ph::DOUBLE ELSE ph::DOUBLE / a_ph END,
    CASE WHEN a_density = 0 THEN density::DOUBLE ELSE density::DOUBLE / a_density END,
    CASE WHEN a_free_sulfur_dioxide = 0 THEN free_sulfur_dioxide::DOUBLE ELSE free_sulfur_dioxide::DOUBLE / a_free_sulfur_dioxide END,
    CASE WHEN a_total_sulfur_dioxide = 0 THEN total_sulfur_dioxide::DOUBLE ELSE total_sulfur_dioxide::DOUBLE / a_total_sulfur_dioxide END,
    CASE WHEN a_chlorides = 0 THEN chlorides::DOUBLE ELSE chlorides::DOUBLE / a_chlorides END,
    CASE WHEN a_residual_sugar = 0 THEN residual_sugar::DOUBLE ELSE residual_sugar::DOUBLE / a_residual_sugar END,
    CASE WHEN a_citric_acid = 0 THEN citric_acid::DOUBLE ELSE citric_acid::DOUBLE / a_citric_acid END,
    CASE WHEN a_volatile_acidity = 0 THEN volatile_acidity::DOUBLE ELSE volatile_acidity::DOUBLE / a_volatile_acidity END,
    CASE WHEN a_fixed_acidity = 0 THEN fixed_acidity::DOUBLE ELSE fixed_acidity::DOUBLE / a_fixed_acidity END
  ] AS scaled
FROM u CROSS JOIN st
