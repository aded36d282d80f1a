WITH cur AS (SELECT * FROM wine_samples QUALIFY ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY ingested_at DESC, batch_id DESC, winery_id DESC NULLS LAST, wine_type DESC NULLS LAST, vintage DESC NULLS LAST, fixed_acidity DESC NULLS LAST, volatile_acidity DESC NULLS LAST, citric_acid DESC NULLS LAST, residual_sugar DESC NULLS LAST, chlorides DESC NULLS LAST, free_sulfur_dioxide DESC NULLS LAST, total_sulfur_dioxide DESC NULLS LAST, density DESC NULLS LAST, ph DESC NULLS LAST, sulphates DESC NULLS LAST, alcohol DESC NULLS LAST, quality DESC NULLS LAST, split DESC NULLS LAST, measured_at DESC NULLS LAST) = 1)
SELECT c.winery_id, w.winery_name, w.region, count(*)::BIGINT AS samples,
       avg(c.quality) AS mean_quality,
       avg(CASE WHEN c.quality >= 7 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS top_share,
       min(c.quality) AS lowest_quality, max(c.quality) AS highest_quality
FROM cur AS c LEFT JOIN wineries AS w ON c.winery_id = w.winery_id
WHERE c.winery_id IS NOT NULL AND c.quality BETWEEN 0 AND 10
GROUP BY c.winery_id, w.winery_name, w.region
