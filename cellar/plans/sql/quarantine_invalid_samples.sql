WITH flagged AS (
  SELECT s.sample_id, s.batch_id, s.ingested_at,
         list_filter([
           CASE WHEN s.quality IS NULL THEN 'missing_label' END,
           CASE WHEN s.quality NOT BETWEEN 0 AND 10 THEN 'label_out_of_range' END,
           CASE WHEN alcohol IS NULL OR sulphates IS NULL OR ph IS NULL OR density IS NULL OR free_sulfur_dioxide IS NULL OR total_sulfur_dioxide IS NULL OR chlorides IS NULL OR residual_sugar IS NULL OR citric_acid IS NULL OR volatile_acidity IS NULL OR fixed_acidity IS NULL THEN 'missing_feature' END,
           CASE WHEN coalesce(isnan(alcohol) OR isnan(sulphates) OR isnan(ph) OR isnan(density) OR isnan(free_sulfur_dioxide) OR isnan(total_sulfur_dioxide) OR isnan(chlorides) OR isnan(residual_sugar) OR isnan(citric_acid) OR isnan(volatile_acidity) OR isnan(fixed_acidity), false) THEN 'nan_feature' END,
           CASE WHEN coalesce(isinf(alcohol) OR isinf(sulphates) OR isinf(ph) OR isinf(density) OR isinf(free_sulfur_dioxide) OR isinf(total_sulfur_dioxide) OR isinf(chlorides) OR isinf(residual_sugar) OR isinf(citric_acid) OR isinf(volatile_acidity) OR isinf(fixed_acidity), false) THEN 'infinite_feature' END,
           CASE WHEN s.winery_id IS NOT NULL AND k.winery_id IS NULL THEN 'unknown_winery' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM wine_samples AS s
  LEFT JOIN (SELECT DISTINCT winery_id FROM wineries) AS k ON s.winery_id = k.winery_id
)
SELECT sample_id, batch_id, ingested_at, reasons FROM flagged WHERE len(reasons) > 0
