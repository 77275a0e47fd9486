-- uses: fact_claims
SELECT * FROM fact_claims
