SELECT sample_id, batch_id, winery_id, wine_type, quality, split, measured_at, ingested_at, deliveries
FROM (
  SELECT *, count(*) OVER (PARTITION BY sample_id) AS deliveries FROM wine_samples
  QUALIFY ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY ingested_at DESC, batch_id DESC, winery_id DESC NULLS LAST, wine_type DESC NULLS LAST, vintage DESC NULLS LAST, fixed_acidity DESC NULLS LAST, volatile_acidity DESC NULLS LAST, citric_acid DESC NULLS LAST, residual_sugar DESC NULLS LAST, chlorides DESC NULLS LAST, free_sulfur_dioxide DESC NULLS LAST, total_sulfur_dioxide DESC NULLS LAST, density DESC NULLS LAST, ph DESC NULLS LAST, sulphates DESC NULLS LAST, alcohol DESC NULLS LAST, quality DESC NULLS LAST, split DESC NULLS LAST, measured_at DESC NULLS LAST) = 1
)
