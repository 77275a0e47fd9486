-- uses: clean_customers
SELECT * FROM clean_customers
