-- uses: products_dated
-- Per version: closed end on or after the next start (neighbour), or start on or
-- before the latest end of any earlier version, an open end counting as unbounded (strict).
SELECT *,
       COALESCE(end_date IS NOT NULL AND next_start IS NOT NULL AND end_date >= next_start, FALSE) AS neighbour_overlap,
       COALESCE(effective_date IS NOT NULL AND latest_end IS NOT NULL AND effective_date <= latest_end, FALSE) AS strict_overlap
FROM (
    SELECT *,
           lead(effective_date) OVER w AS next_start,
           max(CASE WHEN effective_date IS NOT NULL THEN COALESCE(end_date, DATE '9999-12-31') END)
               OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM products_dated
    WINDOW w AS (PARTITION BY product_code
                 ORDER BY effective_date ASC NULLS FIRST, version ASC NULLS FIRST, end_date ASC NULLS FIRST)
)
