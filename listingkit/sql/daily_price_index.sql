-- Per day: distinct cards, positive finite prices, their mean and lower median.
WITH cards AS (
  SELECT DISTINCT ON (date_ingested, page_id, pos) date_ingested,
    CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN CAST(regexp_extract(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE) END AS v
  FROM bronze_listings
), p AS (
  SELECT date_ingested, CASE WHEN v > 0 AND NOT isinf(v) AND NOT isnan(v) THEN v END AS p FROM cards
), r AS (
  SELECT date_ingested, p, count(*) OVER (PARTITION BY date_ingested ORDER BY p RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY date_ingested) AS n FROM p WHERE p IS NOT NULL
), m AS (SELECT date_ingested, min(p) FILTER (WHERE le >= ceil(n * 0.5)) AS median_price FROM r GROUP BY 1)
SELECT a.date_ingested, a.cards, a.priced, a.avg_price, m.median_price FROM (
  SELECT date_ingested, CAST(count(*) AS BIGINT) AS cards, CAST(count(p) AS BIGINT) AS priced, avg(p) AS avg_price
  FROM p GROUP BY 1) a LEFT JOIN m USING (date_ingested)
