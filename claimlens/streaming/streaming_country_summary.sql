-- uses: country_summary
SELECT * FROM country_summary
