WITH active AS (
  SELECT DISTINCT order_customer_id AS customer, year(order_date) * 12 + month(order_date) - 1 AS month
  FROM shop_orders WHERE order_customer_id IS NOT NULL),
cohorts AS (SELECT customer, min(month) AS cohort FROM active GROUP BY customer),
sizes AS (SELECT cohort, count(*) AS everyone FROM cohorts GROUP BY cohort)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month,
       CAST(month - cohort AS INTEGER) AS months_later, count(*) AS customers,
       count(*) / any_value(everyone) AS share
FROM active JOIN cohorts USING (customer) JOIN sizes USING (cohort)
GROUP BY cohort, month
