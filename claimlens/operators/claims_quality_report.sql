SELECT CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(CASE WHEN n > 1 THEN 1 END) AS BIGINT)
          FROM (SELECT COUNT(*) AS n FROM claims GROUP BY claim_id)) AS duplicate_claim_ids,
       CAST(COUNT(CASE WHEN claim_amount < 0 THEN 1 END) AS BIGINT) AS negative_claim_amounts,
       CAST(COUNT(CASE WHEN status IS NOT NULL AND status NOT IN ('APPROVED', 'REJECTED', 'PENDING') THEN 1 END) AS BIGINT) AS invalid_status,
       CAST(COUNT(CASE WHEN claim_type IS NOT NULL AND claim_type NOT IN ('HEALTH', 'LIFE', 'AUTO', 'HOME') THEN 1 END) AS BIGINT) AS invalid_claim_type
FROM claims
