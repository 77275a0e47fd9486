-- uses: fact_claims
SELECT CAST(COUNT(CASE WHEN status = 'APPROVED' THEN 1 END) AS BIGINT) AS approved_claims,
       CAST(COUNT(CASE WHEN status = 'REJECTED' THEN 1 END) AS BIGINT) AS rejected_claims,
       CAST(COUNT(CASE WHEN status = 'PENDING' THEN 1 END) AS BIGINT) AS pending_claims
FROM fact_claims
