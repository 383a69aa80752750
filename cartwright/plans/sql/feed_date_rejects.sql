-- Feed records whose order date reads neither as date-time text nor as epoch milliseconds.
SELECT *, CASE WHEN order_date IS NULL THEN 'missing' WHEN order_date = '' THEN 'empty' ELSE 'unreadable' END AS reason
FROM order_details
WHERE NOT coalesce(
  (regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
     AND try_strptime(order_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL)
  OR (regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
     AND try_strptime(order_date, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)
  OR regexp_full_match(order_date, '\d{1,15}'), false)
