WITH split AS (
    SELECT string_split(regexp_replace(value, '\r$', ''), chr(9)) AS f FROM customer_lines
), exported AS (
    SELECT DISTINCT f[1]::BIGINT AS customer_id, list_transform(f[2:], lambda v: nullif(v, '')) AS line
    FROM split WHERE len(f) = 9 AND regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
), versions AS (SELECT customer_id, count(*) AS versions, any_value(line) AS line FROM exported GROUP BY 1),
known AS (
    SELECT customer_id, list_transform([customer_fname, customer_lname, customer_email, customer_password, customer_street, customer_city, customer_state, customer_zipcode], lambda v: nullif(v, '')) AS known FROM customers
), compared AS (
    SELECT coalesce(v.customer_id, k.customer_id) AS customer_id,
           CASE WHEN v.customer_id IS NULL THEN 'missing' WHEN versions > 1 THEN 'conflict' WHEN k.customer_id IS NULL THEN 'new'
                WHEN line IS DISTINCT FROM known THEN 'changed' END AS change, line, known
    FROM versions v FULL JOIN known k ON k.customer_id = v.customer_id
)
SELECT customer_id, change, CASE WHEN change = 'changed' THEN concat_ws(',',
    CASE WHEN line[1] IS DISTINCT FROM known[1] THEN 'customer_fname' END,
    CASE WHEN line[2] IS DISTINCT FROM known[2] THEN 'customer_lname' END,
    CASE WHEN line[3] IS DISTINCT FROM known[3] THEN 'customer_email' END,
    CASE WHEN line[4] IS DISTINCT FROM known[4] THEN 'customer_password' END,
    CASE WHEN line[5] IS DISTINCT FROM known[5] THEN 'customer_street' END,
    CASE WHEN line[6] IS DISTINCT FROM known[6] THEN 'customer_city' END,
    CASE WHEN line[7] IS DISTINCT FROM known[7] THEN 'customer_state' END,
    CASE WHEN line[8] IS DISTINCT FROM known[8] THEN 'customer_zipcode' END) END AS changed_columns
FROM compared WHERE change IS NOT NULL
