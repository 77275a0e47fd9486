-- uses: fact_claims
-- Once every claim has been taken, the stored fact equals the fact built in one go.
SELECT * FROM fact_claims
