-- Feed records received more than 24 hours after their parsed order time.
WITH parsed AS (
  SELECT order_id, received_at,
         CASE
           WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN try_strptime(order_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
           WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(order_date, '%Y-%m-%dT%H:%M:%SZ')
           WHEN regexp_full_match(order_date, '\d{1,15}')
             THEN make_timestamp(CAST(order_date AS BIGINT) * 1000)
         END AS ts
  FROM order_details
)
SELECT order_id, timezone('UTC', ts) AS order_ts, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(timezone('UTC', ts))) / 1000000) AS BIGINT) AS delay_seconds
FROM parsed
WHERE ts IS NOT NULL AND epoch_us(received_at) - epoch_us(timezone('UTC', ts)) > CAST(24 AS BIGINT) * 3600 * 1000000
