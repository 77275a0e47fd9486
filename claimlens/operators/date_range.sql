SELECT MIN(CAST(claim_date AS DATE)) AS min_claim_date, MAX(CAST(claim_date AS DATE)) AS max_claim_date
FROM claims
