SELECT claim_month, claims, late_claims, max_delay_days,
       COALESCE(CAST(round(CAST(CAST(CAST(late_claims AS DOUBLE) / NULLIF(CAST(claims AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE), 0.0) AS late_share
FROM (
    SELECT strftime(CAST(claim_date AS DATE), '%Y-%m') AS claim_month,
           CAST(COUNT(*) AS BIGINT) AS claims,
           CAST(COUNT(CASE WHEN delay_days > 30 THEN 1 END) AS BIGINT) AS late_claims,
           CAST(MAX(delay_days) AS INTEGER) AS max_delay_days
    FROM (
        SELECT claim_date,
               CAST(floor(epoch_us(ingested_at) / 86400000000.0) AS BIGINT)
                 - CAST(epoch_us(CAST(CAST(claim_date AS DATE) AS TIMESTAMP)) / 86400000000 AS BIGINT) AS delay_days
        FROM claims
    )
    GROUP BY strftime(CAST(claim_date AS DATE), '%Y-%m')
)
