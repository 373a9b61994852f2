-- Ten right-closed equal-width bins per customer measure, empty bins kept.
WITH long AS (
  SELECT 'age' AS column_name, age::DOUBLE AS v FROM mall_customers WHERE age IS NOT NULL
  UNION ALL
  SELECT 'annual_income' AS column_name, annual_income::DOUBLE AS v FROM mall_customers WHERE annual_income IS NOT NULL
  UNION ALL
  SELECT 'spending_score' AS column_name, spending_score::DOUBLE AS v FROM mall_customers WHERE spending_score IS NOT NULL
),
lim AS (SELECT column_name, min(v) AS mn, max(v) AS mx FROM long GROUP BY column_name),
span AS (
  SELECT column_name, mn, mx,
         CASE WHEN mx = mn THEN mn - CASE WHEN mn = 0 THEN 0.001 ELSE 0.001 * abs(mn) END ELSE mn END AS lo,
         CASE WHEN mx = mn THEN mx + CASE WHEN mx = 0 THEN 0.001 ELSE 0.001 * abs(mx) END ELSE mx END AS hi
  FROM lim
),
bins AS (
  SELECT column_name, i AS bin,
         CASE WHEN i = 0 THEN (CASE WHEN mx = mn THEN lo ELSE mn - 0.001 * (mx - mn) END) ELSE lo + i * ((hi - lo) / 10) END AS lower,
         lo + i * ((hi - lo) / 10) AS e_lo,
         CASE WHEN i = 9 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 10) END AS upper
  FROM span, range(10) t(i)
),
counted AS (
  SELECT b.column_name, b.bin, count(l.v) AS num_rows
  FROM bins b LEFT JOIN long l ON l.column_name = b.column_name AND l.v <= b.upper AND (l.v > b.e_lo OR b.bin = 0)
  GROUP BY b.column_name, b.bin
)
SELECT b.column_name, b.bin::INTEGER AS bin, b.lower, b.upper, c.num_rows FROM bins b JOIN counted c USING (column_name, bin)
