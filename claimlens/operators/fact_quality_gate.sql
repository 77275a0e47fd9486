-- uses: fact_reconciliation
SELECT row_count_reconciliation, duplicate_claim_ids,
       row_count_reconciliation AND duplicate_claim_ids = 0 AS passed
FROM fact_reconciliation
