-- uses: products_dated
SELECT * FROM products_dated
