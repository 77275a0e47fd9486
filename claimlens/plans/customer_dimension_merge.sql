-- uses: clean_customers
-- After all deliveries, the stored dimension equals survivorship over the whole table.
SELECT * FROM clean_customers
