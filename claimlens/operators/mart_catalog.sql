-- uses: claims_reporting_batch
SELECT * FROM claims_reporting_batch
