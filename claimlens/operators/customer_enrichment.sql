-- uses: enriched_claims
SELECT * FROM enriched_claims
