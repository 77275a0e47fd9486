SELECT COALESCE(c.customer_id, c.named, k.id) AS customer_id, c.name, c.country, c.registration_date, c.tier, c.lifetime_value,
       CASE WHEN c.customer_id IS NOT NULL THEN 'delivered' WHEN c.named IS NOT NULL THEN 'name'
            WHEN k.id IS NOT NULL THEN 'attributes' ELSE 'none' END AS id_source
FROM (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(name, 'Customer_(0|-?[1-9][0-9]*)') THEN substr(name, 10) END AS BIGINT) AS named
      FROM customers) c
LEFT JOIN (SELECT country, registration_date, tier, lifetime_value, MIN(customer_id) AS id FROM customers
           GROUP BY ALL HAVING COUNT(DISTINCT customer_id) = 1) k
  ON c.country = k.country AND c.registration_date = k.registration_date AND c.tier = k.tier AND c.lifetime_value = k.lifetime_value
