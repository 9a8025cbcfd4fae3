"""DuckDB SQL stating what the feature jobs return, over the same Parquet tables."""

# The seven listing measurements, in feature order.
_MEASURES = ["carat", "depth", "table", "price", "x", "y", "z"]
_COMPLETE = " AND ".join(f'"{c}" IS NOT NULL' for c in _MEASURES)


def _scaled(c: str, lo: str, hi: str) -> str:
    return f'CASE WHEN "{c}" IS NULL THEN NULL WHEN {hi} = {lo} THEN 0.5 ELSE ("{c}" - {lo}) / ({hi} - {lo}) END'


MEASURE_VECTORS = f"""
SELECT listing_id, listed_at,
       [carat, depth, "table", price::DOUBLE, x, y, z] AS features
FROM diamonds WHERE {_COMPLETE}
"""

JOINTLY_SCALED_MEASURES = (
    f"WITH rows AS (SELECT * FROM diamonds WHERE {_COMPLETE}), "
    "r AS (SELECT "
    + ", ".join(f'MIN("{c}")::DOUBLE AS lo_{c}, MAX("{c}")::DOUBLE AS hi_{c}' for c in _MEASURES)
    + " FROM rows) SELECT listing_id, listed_at, "
    + ", ".join(f"{_scaled(c, f'lo_{c}', f'hi_{c}')} AS {c}_scale" for c in _MEASURES)
    + " FROM rows, r"
)

COLUMNWISE_SCALED_LISTINGS = (
    "WITH r AS (SELECT "
    + ", ".join(f'MIN("{c}")::DOUBLE AS lo_{c}, MAX("{c}")::DOUBLE AS hi_{c}' for c in _MEASURES)
    + " FROM diamonds) SELECT listing_id, "
    + f"{_scaled('carat', 'lo_carat', 'hi_carat')} AS carat_scale, color, clarity, "
    + ", ".join(f"{_scaled(c, f'lo_{c}', f'hi_{c}')} AS {c}_scale" for c in _MEASURES[1:])
    + ", CASE WHEN cut IN ('Good', 'Very Good') THEN 'High' ELSE 'Low' END AS label, "
    + "CASE WHEN price >= 330 THEN 'high_price' WHEN price < 330 THEN 'low_price' END AS price_group"
    + " FROM diamonds, r"
)

MAXABS_SCALED_MEASURES = (
    "WITH m AS (SELECT "
    + ", ".join(f'MAX(ABS("{c}"))::DOUBLE AS m_{c}' for c in _MEASURES)
    + " FROM diamonds) SELECT listing_id, listed_at, "
    + ", ".join(
        f'CASE WHEN "{c}" IS NULL THEN NULL WHEN m_{c} = 0 THEN 0.0 ELSE "{c}" / m_{c} END AS {c}_maxabs'
        for c in _MEASURES
    )
    + " FROM diamonds, m"
)

GRADE_INDICES = """
WITH colors AS (
  SELECT color, (ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, color ASC) - 1)::DOUBLE AS idx
  FROM diamonds WHERE color IS NOT NULL GROUP BY color
), clarities AS (
  SELECT clarity, (ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, clarity ASC) - 1)::DOUBLE AS idx
  FROM diamonds WHERE clarity IS NOT NULL GROUP BY clarity
)
SELECT d.listing_id,
       d.color, COALESCE(co.idx, (SELECT COUNT(*) FROM colors)::DOUBLE) AS color_index,
       d.clarity, COALESCE(cl.idx, (SELECT COUNT(*) FROM clarities)::DOUBLE) AS clarity_index
FROM diamonds d
LEFT JOIN colors co ON d.color = co.color
LEFT JOIN clarities cl ON d.clarity = cl.clarity
"""

LABELLED_VECTORS = "SELECT vector_id, label, features FROM feature_vectors"
