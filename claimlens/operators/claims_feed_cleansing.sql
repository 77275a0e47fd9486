SELECT claim_id, customer_id, claim_date, claim_type, claim_amount, status, country, ingested_at
FROM (
    SELECT claim_id, customer_id, claim_date,
           NULLIF(upper(regexp_replace(claim_type, '[\s\x0b\x85\p{Z}]+', '', 'g')), '') AS claim_type, claim_amount,
           NULLIF(upper(regexp_replace(status, '[\s\x0b\x85\p{Z}]+', '', 'g')), '') AS status,
           NULLIF(upper(regexp_replace(country, '[\s\x0b\x85\p{Z}]+', '', 'g')), '') AS country, ingested_at
    FROM claims
)
WHERE COALESCE(claim_type IN ('AUTO', 'HOME', 'HEALTH', 'LIFE'), TRUE)
  AND COALESCE(status IN ('APPROVED', 'REJECTED', 'PENDING'), TRUE)
  AND COALESCE(claim_amount >= 0, TRUE)
QUALIFY ROW_NUMBER() OVER (
    PARTITION BY claim_id
    ORDER BY ingested_at DESC NULLS LAST,
             CAST(customer_id IS NULL AS INTEGER) + CAST(claim_date IS NULL AS INTEGER) + CAST(claim_type IS NULL AS INTEGER)
               + CAST(claim_amount IS NULL AS INTEGER) + CAST(status IS NULL AS INTEGER) + CAST(country IS NULL AS INTEGER),
             customer_id NULLS LAST, claim_date NULLS LAST, claim_type NULLS LAST, claim_amount NULLS LAST,
             status NULLS LAST, country NULLS LAST) = 1
