-- uses: portfolio_rows
SELECT * FROM portfolio_rows WHERE product_code IS NOT NULL AND product_code <> ''
