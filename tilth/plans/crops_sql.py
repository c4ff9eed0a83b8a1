"""DuckDB reference SQL for the baseline query in ``tilth.plans.crops``."""

from tilth.plans.common_sql import COMPLETE_SOIL_SAMPLES, unpivot_finite_sql
from tilth.records import SOIL_MEASURES

_SUMS = "'', sum(support)::BIGINT, sum(predicted)::BIGINT, sum(correct)::BIGINT"

BASELINE_REPORT = f"""
WITH samples AS {COMPLETE_SOIL_SAMPLES},
cells AS {unpivot_finite_sql("samples", SOIL_MEASURES)},
units AS (
    SELECT measure, coalesce(nullif(stddev_pop(value), 0), 1) AS unit FROM cells GROUP BY ALL),
centres AS (SELECT label AS guess, measure, avg(value) AS centre FROM cells GROUP BY ALL),
guesses AS (
    SELECT label, guess FROM cells JOIN units USING (measure) JOIN centres USING (measure)
    GROUP BY seq, label, guess
    QUALIFY row_number() OVER (
        PARTITION BY seq ORDER BY round(sum(pow((value - centre) / unit, 2)), 11), guess) = 1),
classes AS (
    SELECT label, count(*) AS support,
        (SELECT count(*) FROM guesses other WHERE other.guess = guesses.label) AS predicted,
        count(*) FILTER (guess = label) AS correct
    FROM guesses GROUP BY label),
scores AS (
    SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS p, correct / support AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM classes)
SELECT 'class' AS kind, label, support, predicted, correct,
    p AS precision_score, r AS recall_score, f AS f1_score
FROM scores
UNION ALL SELECT 'macro', {_SUMS}, avg(p), avg(r), avg(f) FROM scores HAVING count(*) > 0
UNION ALL SELECT 'weighted', {_SUMS}, sum(p * support) / sum(support),
    sum(r * support) / sum(support), sum(f * support) / sum(support) FROM scores HAVING count(*) > 0
UNION ALL SELECT 'accuracy', {_SUMS}, sum(correct) / sum(support),
    sum(correct) / sum(support), sum(correct) / sum(support) FROM scores HAVING count(*) > 0"""
