-- uses: products_dated
SELECT * FROM (
WITH valid AS (
    SELECT DISTINCT * FROM products_dated WHERE effective_date IS NOT NULL AND COALESCE(end_date >= effective_date, TRUE)
), days AS (
    -- Every day up to the last change; from then on the open versions hold for good.
    SELECT CAST(UNNEST(generate_series(MIN(effective_date), MAX(GREATEST(effective_date, COALESCE(end_date, effective_date))) + 1, INTERVAL 1 DAY)) AS DATE) AS day
    FROM valid
), winners AS (
    SELECT day, valid.* FROM days JOIN valid ON effective_date <= day AND COALESCE(end_date >= day, TRUE)
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY product_code, day
        ORDER BY version DESC, effective_date DESC, end_date DESC NULLS FIRST, product_name NULLS LAST, avg_premium NULLS LAST,
                 commission_rate NULLS LAST, risk_category NULLS LAST, is_current NULLS LAST) = 1
), stretches AS (
    SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY product_code, product_name, version, effective_date, end_date, is_current,
                                                         avg_premium, commission_rate, risk_category ORDER BY day) AS INTEGER) AS stretch
    FROM winners
), runs AS (
    SELECT product_code, product_name, version, avg_premium, commission_rate, risk_category, MIN(day) AS first_day,
           NULLIF(MAX(day), (SELECT MAX(day) FROM days)) AS last_day
    FROM stretches
    GROUP BY product_code, product_name, version, effective_date, end_date, is_current, avg_premium, commission_rate, risk_category, stretch
)
SELECT product_code, product_name, version, first_day AS effective_date, last_day AS end_date, last_day IS NULL AS is_current,
       avg_premium, commission_rate, risk_category
FROM runs
)
