WITH rev AS (
  SELECT DISTINCT revision_id, sample_id, quality, reviewer, revised_at FROM label_revisions
),
cur AS (SELECT sample_id, quality AS original_quality FROM wine_samples QUALIFY ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY ingested_at DESC, batch_id DESC, winery_id DESC NULLS LAST, wine_type DESC NULLS LAST, vintage DESC NULLS LAST, fixed_acidity DESC NULLS LAST, volatile_acidity DESC NULLS LAST, citric_acid DESC NULLS LAST, residual_sugar DESC NULLS LAST, chlorides DESC NULLS LAST, free_sulfur_dioxide DESC NULLS LAST, total_sulfur_dioxide DESC NULLS LAST, density DESC NULLS LAST, ph DESC NULLS LAST, sulphates DESC NULLS LAST, alcohol DESC NULLS LAST, quality DESC NULLS LAST, split DESC NULLS LAST, measured_at DESC NULLS LAST) = 1),
win AS (
  SELECT sample_id, revision_id AS winner FROM rev
  QUALIFY ROW_NUMBER() OVER (PARTITION BY sample_id ORDER BY revised_at DESC, revision_id DESC, quality DESC NULLS LAST) = 1
),
marked AS (
  SELECT rev.*, cur.sample_id IS NOT NULL AS known, cur.original_quality, win.winner
  FROM rev LEFT JOIN cur ON rev.sample_id = cur.sample_id LEFT JOIN win ON rev.sample_id = win.sample_id
)
SELECT reviewer, count(*)::BIGINT AS revisions, count(DISTINCT sample_id)::BIGINT AS samples,
       count(*) FILTER (WHERE NOT known)::BIGINT AS unknown_samples,
       count(*) FILTER (WHERE known AND revision_id = winner)::BIGINT AS winning,
       count(*) FILTER (WHERE known AND revision_id = winner AND quality IS DISTINCT FROM original_quality)::BIGINT AS changed,
       avg(CASE WHEN known AND revision_id = winner THEN abs(quality - original_quality)::DOUBLE END) AS mean_abs_change
FROM marked GROUP BY reviewer
