-- NULL count per column of each source, with the table's row count.
SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count, CAST(row_count AS BIGINT) AS row_count
FROM (
    SELECT 'claims' AS table_name, u.column_name, u.null_count, u.row_count, u.pos
    FROM (
        SELECT COUNT(*) AS row_count,
               COUNT(*) - COUNT(claim_id) AS n0, COUNT(*) - COUNT(customer_id) AS n1,
               COUNT(*) - COUNT(claim_date) AS n2, COUNT(*) - COUNT(claim_type) AS n3,
               COUNT(*) - COUNT(claim_amount) AS n4, COUNT(*) - COUNT(status) AS n5,
               COUNT(*) - COUNT(country) AS n6, COUNT(*) - COUNT(ingested_at) AS n7
        FROM claims
    ) AS w,
    LATERAL (VALUES ('claim_id', w.n0, w.row_count, 0), ('customer_id', w.n1, w.row_count, 1),
                    ('claim_date', w.n2, w.row_count, 2), ('claim_type', w.n3, w.row_count, 3),
                    ('claim_amount', w.n4, w.row_count, 4), ('status', w.n5, w.row_count, 5),
                    ('country', w.n6, w.row_count, 6), ('ingested_at', w.n7, w.row_count, 7))
        AS u(column_name, null_count, row_count, pos)
    UNION ALL
    SELECT 'customers', u.column_name, u.null_count, u.row_count, u.pos
    FROM (
        SELECT COUNT(*) AS row_count,
               COUNT(*) - COUNT(customer_id) AS n0, COUNT(*) - COUNT(name) AS n1,
               COUNT(*) - COUNT(country) AS n2, COUNT(*) - COUNT(registration_date) AS n3,
               COUNT(*) - COUNT(tier) AS n4, COUNT(*) - COUNT(lifetime_value) AS n5
        FROM customers
    ) AS w,
    LATERAL (VALUES ('customer_id', w.n0, w.row_count, 0), ('name', w.n1, w.row_count, 1),
                    ('country', w.n2, w.row_count, 2), ('registration_date', w.n3, w.row_count, 3),
                    ('tier', w.n4, w.row_count, 4), ('lifetime_value', w.n5, w.row_count, 5))
        AS u(column_name, null_count, row_count, pos)
    UNION ALL
    SELECT 'products', u.column_name, u.null_count, u.row_count, u.pos
    FROM (
        SELECT COUNT(*) AS row_count,
               COUNT(*) - COUNT(product_code) AS n0, COUNT(*) - COUNT(product_name) AS n1,
               COUNT(*) - COUNT(version) AS n2, COUNT(*) - COUNT(effective_date) AS n3,
               COUNT(*) - COUNT(end_date) AS n4, COUNT(*) - COUNT(is_current) AS n5,
               COUNT(*) - COUNT(avg_premium) AS n6, COUNT(*) - COUNT(commission_rate) AS n7,
               COUNT(*) - COUNT(risk_category) AS n8
        FROM products
    ) AS w,
    LATERAL (VALUES ('product_code', w.n0, w.row_count, 0), ('product_name', w.n1, w.row_count, 1),
                    ('version', w.n2, w.row_count, 2), ('effective_date', w.n3, w.row_count, 3),
                    ('end_date', w.n4, w.row_count, 4), ('is_current', w.n5, w.row_count, 5),
                    ('avg_premium', w.n6, w.row_count, 6), ('commission_rate', w.n7, w.row_count, 7),
                    ('risk_category', w.n8, w.row_count, 8))
        AS u(column_name, null_count, row_count, pos)
) AS t
