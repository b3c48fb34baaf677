WITH purchases AS (SELECT * FROM enrollments JOIN products USING (product_id))
SELECT enrollment_id, 'free_trial' AS category
FROM purchases WHERE lower(product_subtype) = 'free trial'
UNION ALL
SELECT enrollment_id, 'online_companion'
FROM purchases WHERE lower(product_subtype) = 'online companion'
UNION ALL
SELECT enrollment_id, 'repeat_purchase'
FROM purchases WHERE transaction_code IN ('404', '405', '406')
