-- Weights that balance the risk classes.
-- uses: training_set
SELECT risk_level, count(*) AS n_rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM training_set
GROUP BY risk_level
