, fo AS (
  SELECT u.customer_id,
         lower(regexp_replace(nfc_normalize(u.customer_name), '^\s+|\s+$', '', 'g')) AS folded_name,
         lower(regexp_replace(nfc_normalize(u.customer_email), '^\s+|\s+$', '', 'g')) AS folded_email,
         coalesce(o.orders, 0) AS orders
  FROM d_customer u LEFT JOIN (SELECT customer_id, count(*) AS orders FROM f_order GROUP BY 1) o
    ON u.customer_id = o.customer_id
)
SELECT folded_name, folded_email, CAST(count(*) AS INTEGER) AS members, list(customer_id ORDER BY customer_id) AS customer_ids,
       CAST(sum(orders) AS BIGINT) AS orders
FROM fo GROUP BY folded_name, folded_email HAVING count(*) >= 2
