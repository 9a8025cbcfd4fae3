"""Reference SQL (DuckDB dialect) stating what the score-log and review jobs return."""

DISTINCT_SCORES = "(SELECT DISTINCT * FROM model_scores)"
SCORE = "CASE WHEN len(probability) >= 2 THEN probability[2] END"

TRUE_POSITIVE_EVENTS = "SELECT * FROM model_scores WHERE label = 1 AND prediction = 1"

CONFUSION_CELLS = f"""
SELECT COUNT(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp,
       COUNT(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn,
       COUNT(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
       COUNT(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn,
       COUNT(*)::BIGINT AS total
FROM {DISTINCT_SCORES}
"""

BINARY_RATES = f"""
WITH c AS ({CONFUSION_CELLS})
SELECT CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

# One row per distinct score with running class counts from the top score down.
SCORE_POINTS = f"""
WITH s AS (SELECT {SCORE} AS score, label FROM {DISTINCT_SCORES}
           WHERE label IN (0, 1) AND {SCORE} IS NOT NULL),
g AS (SELECT score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY score),
t AS (SELECT SUM(pos) AS P, SUM(neg) AS N FROM g)
SELECT score, pos, neg, P, N,
       SUM(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_pos,
       SUM(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_neg
FROM g, t
"""

AREA_UNDER_ROC = f"""
WITH p AS ({SCORE_POINTS}),
seg AS (SELECT cum_neg / N AS fpr, cum_pos / P AS tpr,
               COALESCE(LAG(cum_neg / N) OVER (ORDER BY score DESC), 0) AS fpr0,
               COALESCE(LAG(cum_pos / P) OVER (ORDER BY score DESC), 0) AS tpr0, P, N FROM p)
SELECT CASE WHEN MAX(P) > 0 AND MAX(N) > 0 THEN SUM((fpr - fpr0) * (tpr + tpr0) / 2) END AS auc_roc FROM seg
"""

AREA_UNDER_PR = f"""
WITH p AS ({SCORE_POINTS}),
pt AS (SELECT score, cum_pos / P AS recall, cum_pos / (cum_pos + cum_neg) AS precision, P FROM p),
seg AS (SELECT recall, precision,
               COALESCE(LAG(recall) OVER (ORDER BY score DESC), 0) AS recall0,
               COALESCE(LAG(precision) OVER (ORDER BY score DESC), precision) AS precision0, P FROM pt)
SELECT CASE WHEN MAX(P) > 0 THEN SUM((recall - recall0) * (precision + precision0) / 2) END AS auc_pr FROM seg
"""

ROC_POINTS = f"""
SELECT score AS threshold, CASE WHEN N > 0 THEN cum_neg / N END AS fpr,
       CASE WHEN P > 0 THEN cum_pos / P END AS tpr FROM ({SCORE_POINTS})
"""

PR_POINTS = f"""
SELECT score AS threshold, CASE WHEN P > 0 THEN cum_pos / P END AS recall,
       cum_pos / (cum_pos + cum_neg) AS precision FROM ({SCORE_POINTS})
"""

WEIGHTED_MULTICLASS = f"""
WITH r AS (SELECT label AS l, prediction AS p FROM {DISTINCT_SCORES} WHERE label IS NOT NULL AND prediction IS NOT NULL),
cls AS (SELECT l, COUNT(*) AS labelled, COUNT(*) FILTER (WHERE p = l) AS hits FROM r GROUP BY l),
pr AS (SELECT p, COUNT(*) AS predicted FROM r GROUP BY p),
m AS (SELECT cls.*, CASE WHEN COALESCE(predicted, 0) > 0 THEN hits / predicted ELSE 0 END AS prec,
             hits / labelled AS rec FROM cls LEFT JOIN pr ON cls.l = pr.p),
f AS (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1 FROM m),
s AS (SELECT SUM(labelled) AS t, SUM(hits) AS h, SUM(prec * labelled) AS wp, SUM(rec * labelled) AS wr,
             SUM(f1 * labelled) AS wf FROM f HAVING SUM(labelled) > 0)
SELECT 'accuracy' AS metric, h / t AS value FROM s UNION ALL
SELECT 'weighted_precision', wp / t FROM s UNION ALL
SELECT 'weighted_recall', wr / t FROM s UNION ALL
SELECT 'weighted_f1', wf / t FROM s
"""

VERSION_POINTS = f"""
WITH s AS (SELECT model_version, {SCORE} AS score, label FROM {DISTINCT_SCORES}
           WHERE label IN (0, 1) AND prediction IS NOT NULL AND {SCORE} IS NOT NULL),
g AS (SELECT model_version, score, COUNT(*) FILTER (WHERE label = 1) AS pos,
             COUNT(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY 1, 2),
t AS (SELECT model_version, SUM(pos) AS P, SUM(neg) AS N FROM g GROUP BY 1)
SELECT g.model_version, score, P, N,
  SUM(pos) OVER (PARTITION BY g.model_version ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_pos,
  SUM(neg) OVER (PARTITION BY g.model_version ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_neg
FROM g JOIN t USING (model_version)
"""

EVALUATION_BY_VERSION = f"""
WITH u AS (SELECT * FROM {DISTINCT_SCORES}
           WHERE label IS NOT NULL AND prediction IS NOT NULL AND {SCORE} IS NOT NULL),
c AS (SELECT model_version, COUNT(*)::BIGINT AS n,
        COUNT(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp,
        COUNT(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
        COUNT(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn,
        COUNT(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn FROM u GROUP BY 1),
p AS ({VERSION_POINTS}),
pt AS (SELECT model_version, score, P, N, cum_neg / N AS fpr, cum_pos / P AS tpr,
              cum_pos / (cum_pos + cum_neg) AS precision FROM p),
seg AS (SELECT *, COALESCE(LAG(fpr) OVER w, 0) AS fpr0, COALESCE(LAG(tpr) OVER w, 0) AS tpr0,
               COALESCE(LAG(precision) OVER w, precision) AS precision0
        FROM pt WINDOW w AS (PARTITION BY model_version ORDER BY score DESC)),
a AS (SELECT model_version,
        CASE WHEN MAX(P) > 0 AND MAX(N) > 0 THEN SUM((fpr - fpr0) * (tpr + tpr0) / 2) END AS auc_roc,
        CASE WHEN MAX(P) > 0 THEN SUM((tpr - tpr0) * (precision + precision0) / 2) END AS auc_pr
      FROM seg GROUP BY 1)
SELECT c.model_version, n, tp, fp, fn, tn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1,
  a.auc_pr, a.auc_roc
FROM c LEFT JOIN a USING (model_version)
"""

ERROR_RATE_BY_COLOR = f"""
WITH s AS (SELECT * FROM {DISTINCT_SCORES} WHERE label IS NOT NULL AND prediction IS NOT NULL),
c AS (SELECT DISTINCT listing_id, color FROM diamonds WHERE color IS NOT NULL)
SELECT model_version, color, COUNT(*)::BIGINT AS scored,
       COUNT(*) FILTER (WHERE prediction <> label)::BIGINT AS errors,
       COUNT(*) FILTER (WHERE prediction <> label) / COUNT(*) AS error_rate
FROM s JOIN c USING (listing_id) GROUP BY 1, 2
"""

MONTHLY_SCORE_DRIFT = f"""
SELECT model_version, CAST(date_trunc('month', scored_at) AS DATE) AS month, COUNT(*)::BIGINT AS rows,
       AVG({SCORE}) AS mean_score, COUNT(label)::BIGINT AS labelled,
       CASE WHEN COUNT(label) > 0 THEN COUNT(*) FILTER (WHERE label = 1) / COUNT(label) END AS positive_rate
FROM {DISTINCT_SCORES} GROUP BY 1, 2
"""

REVIEW_TEXT_LENGTHS = "SELECT review_id, review, length(review)::INT AS length FROM reviews"

REVIEW_LENGTH_BY_RATING = """
SELECT rating, COUNT(*)::BIGINT AS reviews, COUNT(review)::BIGINT AS with_text,
       AVG(length(review)) AS avg_chars, MAX(length(review))::INT AS max_chars
FROM reviews GROUP BY rating
"""

ORPHAN_REVIEWS = """
SELECT review_id, listing_id, posted_at FROM reviews r
WHERE listing_id IS NULL OR NOT EXISTS (SELECT 1 FROM diamonds d WHERE d.listing_id = r.listing_id)
"""

RATING_BY_CUT = """
SELECT cut, COUNT(*)::BIGINT AS reviews, COUNT(rating)::BIGINT AS rated, AVG(rating) AS avg_rating
FROM reviews JOIN (SELECT DISTINCT listing_id, cut FROM diamonds) USING (listing_id) GROUP BY cut
"""

BEST_F1_THRESHOLDS = f"""
WITH s AS (SELECT model_version, {SCORE} AS score, label FROM {DISTINCT_SCORES}
           WHERE label IN (0, 1) AND {SCORE} IS NOT NULL),
g AS (SELECT model_version, score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY ALL),
r AS (SELECT model_version, score AS threshold, SUM(pos) OVER top AS tp, SUM(neg) OVER top AS fp,
             SUM(pos) OVER (PARTITION BY model_version) AS P
      FROM g WINDOW top AS (PARTITION BY model_version ORDER BY score DESC))
SELECT model_version, threshold, tp / (tp + fp) AS precision, tp / P AS recall, 2 * tp / (tp + fp + P) AS f1
FROM r WHERE P > 0
QUALIFY ROW_NUMBER() OVER (PARTITION BY model_version ORDER BY 2 * tp / (tp + fp + P) DESC, threshold DESC) = 1
"""

SCORE_BANDS = f"""
WITH s AS (SELECT model_version, {SCORE} AS score, label FROM {DISTINCT_SCORES}
           WHERE label IN (0, 1) AND {SCORE} BETWEEN 0 AND 1)
SELECT model_version, (SELECT MAX(b) FROM range(10) AS bands(b) WHERE b::DOUBLE / 10 <= score)::INT AS band,
       COUNT(*) AS rows, AVG(score) AS mean_score, AVG(label) AS positive_rate
FROM s GROUP BY 1, 2
"""
