"""Reference SQL (DuckDB) for the jobs of ``tabml.plans.preparation`` and ``tabml.plans.catalog``."""

_BUCKET = "CAST(('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) % 10000"
_SPLIT = _BUCKET.format(salt="split", key="{key}") + " < 7000"

DEALER_CODES = f"""
WITH d AS (
  SELECT DISTINCT * FROM diamonds
), r AS (
  SELECT listing_id, listed_at, dealer_id, coalesce(cut IN ('Good', 'Very Good'), false) AS high,
         {_SPLIT.format(key='listing_id')} AS train, {_BUCKET.format(salt='fold', key='listing_id')} % 2 AS fold
  FROM d
), source AS (
  SELECT f.fold, r.dealer_id, r.high FROM r JOIN (VALUES (0), (1), (2)) f(fold) ON r.train AND r.fold <> f.fold
), whole AS (
  SELECT fold, avg(high::INT) AS p FROM source GROUP BY fold
), own AS (
  SELECT fold, dealer_id, count(*) AS n, sum(high::INT) AS h FROM source GROUP BY fold, dealer_id
)
SELECT r.listing_id, r.listed_at, r.dealer_id, CASE WHEN r.train THEN 'train' ELSE 'test' END AS split,
       (coalesce(own.h, 0) + 20 * whole.p) / (coalesce(own.n, 0) + 20) AS dealer_code
FROM r
LEFT JOIN whole ON whole.fold = CASE WHEN r.train THEN r.fold ELSE 2 END
LEFT JOIN own ON own.fold = whole.fold AND own.dealer_id IS NOT DISTINCT FROM r.dealer_id
"""

CROSS_LISTED = f"""
SELECT listing_id, other_listing_id, ({_SPLIT.format(key='listing_id')}) <> ({_SPLIT.format(key='other_listing_id')}) AS apart
FROM (
  SELECT DISTINCT a.listing_id, b.listing_id AS other_listing_id
  FROM diamonds a JOIN diamonds b ON a.color = b.color AND a.clarity = b.clarity AND a.listing_id < b.listing_id
  WHERE abs(a.carat - b.carat) < 0.015 AND abs(a.x - b.x) < 0.015 AND abs(a.y - b.y) < 0.015 AND abs(a.z - b.z) < 0.015
    AND abs(a.depth - b.depth) < 0.15 AND abs(a."table" - b."table") < 0.15
    AND least(a.x, a.y, a.z) > 0 AND least(b.x, b.y, b.z) > 0
)
"""

REPAIRED_LISTINGS = """
WITH d AS (
  SELECT DISTINCT * FROM diamonds
), u AS (
  SELECT *, CASE WHEN isfinite(carat) AND carat > 0 THEN carat END AS gcarat, CASE WHEN isfinite(depth) AND depth > 0 THEN depth END AS gdepth,
    CASE WHEN isfinite("table") AND "table" > 0 THEN "table" END AS gtable, CASE WHEN isfinite(x) AND x > 0 THEN x END AS gx,
    CASE WHEN isfinite(y) AND y > 0 AND NOT (isfinite(x) AND x > 0 AND y > 5 * x) IS TRUE THEN y END AS gy, CASE WHEN isfinite(z) AND z > 0 THEN z END AS gz
  FROM d
), s AS (
  SELECT gcarat AS c, median(gcarat) AS mcarat, median(gdepth) AS mdepth, median(gtable) AS mtable, median(gx) AS mx, median(gy) AS my, median(gz) AS mz
  FROM u WHERE gcarat IS NOT NULL GROUP BY gcarat
), a AS (
  SELECT median(gcarat) AS acarat, median(gdepth) AS adepth, median(gtable) AS atable, median(gx) AS ax, median(gy) AS ay, median(gz) AS az FROM u
), r AS (
  SELECT u.*, CASE lower(trim(cut)) WHEN 'ideal' THEN 'Ideal' WHEN 'premium' THEN 'Premium' WHEN 'very good' THEN 'Very Good' WHEN 'good' THEN 'Good'
      WHEN 'fair' THEN 'Fair' ELSE cut END AS ncut,
    coalesce(gcarat, mcarat, acarat) AS ncarat, coalesce(gdepth, mdepth, adepth) AS ndepth, coalesce(gtable, mtable, atable) AS ntable,
    coalesce(gx, mx, ax) AS nx, coalesce(gy, my, ay) AS ny, coalesce(gz, mz, az) AS nz
  FROM u LEFT JOIN s ON gcarat = c CROSS JOIN a
)
SELECT listing_id, dealer_id, listed_at, received_at, ncarat, ncut, color, clarity, ndepth, ntable, price, nx, ny, nz,
  list_filter([CASE WHEN ncut IS DISTINCT FROM cut THEN 'cut' END, CASE WHEN ncarat IS DISTINCT FROM carat THEN 'carat' END,
    CASE WHEN ndepth IS DISTINCT FROM depth THEN 'depth' END, CASE WHEN ntable IS DISTINCT FROM "table" THEN 'table' END,
    CASE WHEN nx IS DISTINCT FROM x THEN 'x' END, CASE WHEN ny IS DISTINCT FROM y THEN 'y' END, CASE WHEN nz IS DISTINCT FROM z THEN 'z' END],
    lambda v: v IS NOT NULL) AS changed
FROM r
"""

REVIEWED_LISTINGS_BY_MONTH = """
WITH l AS (
  SELECT listing_id, date_trunc('month', min(listed_at))::DATE AS month FROM diamonds GROUP BY listing_id
), v AS (
  SELECT listing_id, count(*) AS n FROM reviews GROUP BY listing_id
)
SELECT month, count(*) AS listings, count(n) AS reviewed, coalesce(sum(n), 0)::BIGINT AS reviews FROM l LEFT JOIN v USING (listing_id) GROUP BY month
"""
