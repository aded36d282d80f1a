WITH cur AS (SELECT sample_id, quality AS original_quality FROM wine_samples QUALIFY ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY ingested_at DESC, batch_id DESC, winery_id DESC NULLS LAST, wine_type DESC NULLS LAST, vintage DESC NULLS LAST, fixed_acidity DESC NULLS LAST, volatile_acidity DESC NULLS LAST, citric_acid DESC NULLS LAST, residual_sugar DESC NULLS LAST, chlorides DESC NULLS LAST, free_sulfur_dioxide DESC NULLS LAST, total_sulfur_dioxide DESC NULLS LAST, density DESC NULLS LAST, ph DESC NULLS LAST, sulphates DESC NULLS LAST, alcohol DESC NULLS LAST, quality DESC NULLS LAST, split DESC NULLS LAST, measured_at DESC NULLS LAST) = 1),
rev AS (
  SELECT * FROM label_revisions
  QUALIFY ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY revised_at DESC, revision_id DESC) = 1
),
labels AS (
  SELECT cur.sample_id, cur.original_quality,
         CASE WHEN rev.sample_id IS NOT NULL THEN rev.quality ELSE cur.original_quality END AS quality,
         rev.revision_id, rev.revised_at
  FROM cur LEFT JOIN rev ON cur.sample_id = rev.sample_id
)
SELECT sample_id, original_quality, quality, revision_id, revised_at FROM labels
