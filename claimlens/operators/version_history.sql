-- uses: products_dated
SELECT product_code, version, effective_date, end_date, is_current
FROM products_dated
ORDER BY product_code ASC NULLS LAST, version ASC NULLS LAST
