-- uses: monthly_summary
SELECT * FROM monthly_summary
