"""Reference SQL (DuckDB dialect) stating what the listing jobs return.

Each constant is an independent, plain-SQL statement of one job's result over
views named after the tables; the test suite runs it in DuckDB and compares it
with the Spark job. ``BUCKET`` spells out the keyed hash bucket used for
sampling and splitting.
"""

ALL_COLUMNS = "listing_id, dealer_id, listed_at, received_at, carat, cut, color, clarity, depth, \"table\", price, x, y, z"


def bucket(salt: str, key: str = "listing_id") -> str:
    """SQL for the hash bucket: first 8 hex digits of md5(salt ':' key), modulo 10000."""
    return f"((('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT) % 10000)"


CUT_LABEL = "CASE WHEN cut IN ('Good', 'Very Good') THEN 'High' ELSE 'Low' END"
PRICE_GROUP = "CASE WHEN price >= 330 THEN 'high_price' WHEN price < 330 THEN 'low_price' END"

CARAT_AND_COLOR = "SELECT carat, color FROM diamonds"
ID_AND_AMOUNT = "SELECT listing_id AS id, price AS amount FROM diamonds"
LISTINGS_WITH_DIMENSION_SUM = f"SELECT {ALL_COLUMNS}, x + y + z AS x_y_z FROM diamonds"
LISTINGS_WITH_PRICE_DOUBLE = f"SELECT {ALL_COLUMNS}, TRY_CAST(price AS DOUBLE) AS price_double FROM diamonds"
LISTINGS_WITHOUT_RECEIVED_AT = (
    "SELECT listing_id, dealer_id, listed_at, carat, cut, color, clarity, depth, \"table\", price, x, y, z FROM diamonds"
)
FIRST_AND_THIRD_COLUMNS = "SELECT listing_id AS a, listed_at AS b FROM diamonds"
DEEP_LISTINGS = "SELECT * FROM diamonds WHERE depth >= 60"
DEPTH_AT_LEAST_TABLE = "SELECT x, y, depth, \"table\" FROM diamonds WHERE depth >= \"table\""
SHALLOW_IDEAL_LISTINGS = "SELECT * FROM diamonds WHERE depth < 58 AND cut = 'Ideal'"
ALL_LISTINGS = "SELECT * FROM diamonds"
LISTING_ROW_COUNT = "SELECT COUNT(*)::BIGINT AS rows FROM diamonds"

LISTING_SCHEMA_PROFILE = """
WITH n AS (SELECT COUNT(*)::BIGINT AS rows,
  COUNT(*) - COUNT(listing_id) AS c1, COUNT(*) - COUNT(dealer_id) AS c2, COUNT(*) - COUNT(listed_at) AS c3,
  COUNT(*) - COUNT(received_at) AS c4, COUNT(*) - COUNT(carat) AS c5, COUNT(*) - COUNT(cut) AS c6,
  COUNT(*) - COUNT(color) AS c7, COUNT(*) - COUNT(clarity) AS c8, COUNT(*) - COUNT(depth) AS c9,
  COUNT(*) - COUNT("table") AS c10, COUNT(*) - COUNT(price) AS c11, COUNT(*) - COUNT(x) AS c12,
  COUNT(*) - COUNT(y) AS c13, COUNT(*) - COUNT(z) AS c14 FROM diamonds)
SELECT position::INT AS position, column_name, data_type, null_count::BIGINT AS null_count, rows FROM (
  SELECT 1 AS position, 'listing_id' AS column_name, 'bigint' AS data_type, c1 AS null_count, rows FROM n UNION ALL
  SELECT 2, 'dealer_id', 'bigint', c2, rows FROM n UNION ALL
  SELECT 3, 'listed_at', 'timestamp', c3, rows FROM n UNION ALL
  SELECT 4, 'received_at', 'timestamp', c4, rows FROM n UNION ALL
  SELECT 5, 'carat', 'double', c5, rows FROM n UNION ALL
  SELECT 6, 'cut', 'string', c6, rows FROM n UNION ALL
  SELECT 7, 'color', 'string', c7, rows FROM n UNION ALL
  SELECT 8, 'clarity', 'string', c8, rows FROM n UNION ALL
  SELECT 9, 'depth', 'double', c9, rows FROM n UNION ALL
  SELECT 10, 'table', 'double', c10, rows FROM n UNION ALL
  SELECT 11, 'price', 'int', c11, rows FROM n UNION ALL
  SELECT 12, 'x', 'double', c12, rows FROM n UNION ALL
  SELECT 13, 'y', 'double', c13, rows FROM n UNION ALL
  SELECT 14, 'z', 'double', c14, rows FROM n)
"""


def _describe_numeric(c: str) -> str:
    q = f'"{c}"'
    return (
        f"SELECT '{c}' AS column_name, COUNT({q})::BIGINT AS count, AVG({q}::DOUBLE) AS mean, "
        f"STDDEV_SAMP({q}::DOUBLE) AS stddev, MIN({q})::DOUBLE AS min, MAX({q})::DOUBLE AS max, "
        f"NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM diamonds"
    )


def _describe_text(c: str) -> str:
    return (
        f"SELECT '{c}', COUNT({c})::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, "
        f"MIN({c}), MAX({c}) FROM diamonds"
    )


LISTING_DESCRIBE = " UNION ALL ".join(
    [_describe_numeric(c) for c in ["listing_id", "dealer_id", "carat"]]
    + [_describe_text(c) for c in ["cut", "color", "clarity"]]
    + [_describe_numeric(c) for c in ["depth", "table", "price", "x", "y", "z"]]
)

MEASURE_EXTREMES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, MIN(\"{c}\")::DOUBLE AS min_value, MAX(\"{c}\")::DOUBLE AS max_value FROM diamonds"
    for c in ["carat", "depth", "table", "price", "x", "y", "z"]
)

DISTINCT_CUTS = "SELECT DISTINCT cut FROM diamonds"
DISTINCT_LISTING_ROWS = "SELECT DISTINCT * FROM diamonds"
ROWS_PER_COLOR = "SELECT color, COUNT(*)::BIGINT AS count FROM diamonds GROUP BY color"
PRICE_SUM_PER_COLOR = 'SELECT color, SUM(price)::BIGINT AS "sum(price)" FROM diamonds GROUP BY color'
FIVE_COMMONEST_COLORS = """
SELECT ROW_NUMBER() OVER (ORDER BY count DESC, color ASC NULLS LAST)::INT AS rank, color, count
FROM (SELECT color, COUNT(*)::BIGINT AS count FROM diamonds GROUP BY color)
ORDER BY count DESC, color ASC NULLS LAST LIMIT 5
"""
FIVE_COMMONEST_CUTS_OF_DISTINCT_ROWS = """
SELECT ROW_NUMBER() OVER (ORDER BY count DESC, cut ASC NULLS LAST)::INT AS rank, cut, count
FROM (SELECT cut, COUNT(*)::BIGINT AS count FROM (SELECT DISTINCT * FROM diamonds) GROUP BY cut)
ORDER BY count DESC, cut ASC NULLS LAST LIMIT 5
"""
FIRST_TWENTY_LISTINGS = """
SELECT * FROM diamonds
ORDER BY listing_id, listed_at, received_at, price ASC NULLS FIRST LIMIT 20
"""
CUT_LABELS = f"SELECT listing_id, cut, {CUT_LABEL} AS label FROM diamonds"
PRICE_GROUPS = f"SELECT listing_id, price, {PRICE_GROUP} AS price_group FROM diamonds"
PRICE_PER_CARAT = (
    "SELECT listing_id, CASE WHEN carat <> 0 THEN price::DOUBLE / carat END AS price_per_carat FROM diamonds"
)
LABEL_BALANCE_BY_SPLIT = f"""
SELECT CASE WHEN {bucket('split')} < 7000 THEN 'train' ELSE 'test' END AS split, {CUT_LABEL} AS label,
       COUNT(*)::BIGINT AS rows
FROM (SELECT DISTINCT * FROM diamonds) GROUP BY 1, 2
"""
FIVE_PERCENT_SAMPLE = f"SELECT * FROM diamonds WHERE {bucket('sample')} < 500"
TRAIN_TEST_SPLIT = (
    f"SELECT *, CASE WHEN {bucket('split')} < 7000 THEN 'train' ELSE 'test' END AS split FROM diamonds"
)
TRAINING_FOLDS = (
    f"SELECT listing_id, listed_at, ({bucket('fold')} % 2)::INT AS fold FROM diamonds WHERE {bucket('split')} < 7000"
)
DEALER_PROFILE = """
SELECT dealer_id, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT listing_id)::BIGINT AS listings,
       AVG(price)::DOUBLE AS avg_price, MIN(listed_at) AS first_listed, MAX(listed_at) AS last_listed
FROM (SELECT DISTINCT * FROM diamonds) GROUP BY dealer_id
"""
PRICE_PER_CARAT_BY_GRADE = """
SELECT color, clarity, COUNT(*)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE price IS NOT NULL AND carat > 0)::BIGINT AS priced,
       AVG(CASE WHEN price IS NOT NULL AND carat > 0 THEN price / carat END) AS avg_price_per_carat
FROM (SELECT DISTINCT * FROM diamonds) GROUP BY color, clarity
"""
REPEATED_LISTING_IDS = """
WITH r AS (SELECT listing_id, COUNT(*)::BIGINT AS rows FROM diamonds GROUP BY listing_id HAVING COUNT(*) >= 2),
d AS (SELECT listing_id, COUNT(*)::BIGINT AS distinct_rows, COUNT(DISTINCT listed_at)::BIGINT AS versions
      FROM (SELECT DISTINCT * FROM diamonds) GROUP BY listing_id)
SELECT r.listing_id, r.rows, d.distinct_rows, d.versions FROM r JOIN d USING (listing_id)
"""
NEWEST_LISTING_VERSIONS = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, RANK() OVER (PARTITION BY listing_id ORDER BY listed_at DESC, received_at DESC) AS rk
  FROM (SELECT DISTINCT * FROM diamonds)) WHERE rk = 1
"""
INVALID_DIMENSION_ROWS = """
SELECT * FROM (
  SELECT listing_id, listed_at, carat, x, y, z,
    list_filter([CASE WHEN carat IS NULL OR carat <= 0 THEN 'carat' END,
                 CASE WHEN x IS NULL OR x <= 0 THEN 'x' END,
                 CASE WHEN y IS NULL OR y <= 0 THEN 'y' END,
                 CASE WHEN z IS NULL OR z <= 0 THEN 'z' END], lambda v: v IS NOT NULL) AS failed
  FROM (SELECT DISTINCT * FROM diamonds)) WHERE len(failed) > 0
"""
DEALER_DAILY_RUNNING_ROWS = """
SELECT dealer_id, day, rows,
       SUM(rows) OVER (PARTITION BY dealer_id ORDER BY day ROWS UNBOUNDED PRECEDING)::BIGINT AS running_rows
FROM (SELECT dealer_id, CAST(listed_at AS DATE) AS day, COUNT(*)::BIGINT AS rows
      FROM (SELECT DISTINCT * FROM diamonds) GROUP BY 1, 2)
"""
TOP_PRICED_PER_COLOR = """
SELECT color, rank::INT AS rank, listing_id, price, listed_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY color ORDER BY price DESC, listing_id ASC, listed_at DESC) AS rank
  FROM (SELECT DISTINCT * FROM diamonds) WHERE price IS NOT NULL) WHERE rank <= 3
"""
FREQUENT_DEALERS = """
SELECT dealer_id, COUNT(*)::BIGINT AS approx_rows FROM diamonds WHERE dealer_id IS NOT NULL GROUP BY dealer_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM diamonds)
"""
COLOR_LABEL_CONTINGENCY = f"""
WITH d AS (SELECT color, {CUT_LABEL} AS label FROM (SELECT DISTINCT * FROM diamonds)),
c AS (SELECT color, label, COUNT(*)::BIGINT AS n FROM d GROUP BY 1, 2)
SELECT g.color, l.label, COALESCE(c.n, 0)::BIGINT AS n
FROM (SELECT DISTINCT color FROM d) g CROSS JOIN (SELECT DISTINCT label FROM d) l
LEFT JOIN c ON g.color IS NOT DISTINCT FROM c.color AND l.label = c.label
"""

LOWEST_ID_PER_STONE = """
SELECT MIN(listing_id) AS listing_id, carat, cut, color, clarity, depth, "table", price, x, y, z
FROM diamonds GROUP BY ALL
"""

_MEASURES = ["carat", "depth", '"table"', "price", "x", "y", "z"]
MEASURE_CORRELATIONS = " UNION ALL ".join(
    f"""
SELECT '{a.strip('"')}' AS feature_a, '{b.strip('"')}' AS feature_b,
       CASE WHEN MIN({a}) < MAX({a}) AND MIN({b}) < MAX({b}) THEN CORR({a}, {b}) END AS correlation
FROM (SELECT DISTINCT * FROM diamonds) WHERE {" AND ".join(f"{m} IS NOT NULL" for m in _MEASURES)}
"""
    for i, a in enumerate(_MEASURES)
    for b in _MEASURES[i + 1 :]
)

LISTINGS_WITH_REVIEWS_AND_SCORE = f"""
WITH r AS (SELECT listing_id, COUNT(*) AS reviews, AVG(rating) AS avg_rating, MAX(posted_at) AS last_reviewed
           FROM reviews GROUP BY listing_id),
s AS (SELECT DISTINCT listing_id, model_version, scored_at, probability[2] AS score FROM model_scores WHERE len(probability) = 2
      QUALIFY ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT l.listing_id, dealer_id, listed_at, cut, color, clarity, carat, price, COALESCE(reviews, 0) AS reviews,
       avg_rating, last_reviewed, model_version, scored_at, score
FROM ({NEWEST_LISTING_VERSIONS}) l LEFT JOIN r USING (listing_id) LEFT JOIN s USING (listing_id)
"""
