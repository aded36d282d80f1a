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
maj AS (
  SELECT label AS majority_label FROM u WHERE split = 'train'
  GROUP BY label ORDER BY count(*) DESC, label ASC LIMIT 1
),
scored AS (SELECT u.split, maj.majority_label, u.label, maj.majority_label::DOUBLE AS prediction FROM u CROSS JOIN maj),
cm AS (
  SELECT split, majority_label, label AS label, prediction, count(*) AS n FROM scored GROUP BY ALL
),
a AS (
  SELECT split, majority_label, label::DOUBLE AS c, sum(n)::DOUBLE AS support,
         sum(CASE WHEN label::DOUBLE = prediction THEN n ELSE 0 END)::DOUBLE AS tp
  FROM cm GROUP BY ALL
),
p AS (
  SELECT split, majority_label, prediction AS c, sum(n)::DOUBLE AS predicted FROM cm GROUP BY ALL
),
metrics AS (
  SELECT a.split, a.majority_label, sum(a.support)::BIGINT AS rows,
         sum(a.tp) / sum(a.support) AS accuracy,
         sum(a.support * ((2.0::DOUBLE * a.tp) / (a.support + coalesce(p.predicted, 0)))) / sum(a.support) AS weighted_f1
  FROM a LEFT JOIN p ON a.split IS NOT DISTINCT FROM p.split AND a.majority_label IS NOT DISTINCT FROM p.majority_label AND a.c = p.c
  GROUP BY a.split, a.majority_label
)
SELECT split, majority_label, rows, accuracy, weighted_f1 FROM metrics
