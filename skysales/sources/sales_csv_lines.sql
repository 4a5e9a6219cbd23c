-- Landed sales CSV lines classified as kept, rejected (with a reason) or skipped.
csv_text AS (
    SELECT file_name, line_no, line,
           regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS txt
    FROM csv_landing
),
csv_fields AS (
    SELECT *, list_transform(string_split(txt, ','), lambda f: nullif(
              CASE WHEN length(trim(f)) >= 2 AND starts_with(trim(f), '"') AND ends_with(trim(f), '"')
                   THEN trim(substr(trim(f), 2, length(trim(f)) - 2)) ELSE trim(f) END, '')) AS fl
    FROM csv_text
),
csv_raw AS (
    SELECT file_name, line_no, line, txt, len(fl) AS n_fields,
           fl[1] AS r_order_id, fl[2] AS r_customer_id, fl[3] AS r_product_id,
           fl[4] AS r_quantity, fl[5] AS r_price, fl[6] AS r_order_date
    FROM csv_fields
),
csv_typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(r_order_id, '[+-]?[0-9]+') THEN TRY_CAST(r_order_id AS BIGINT) END AS order_id,
        CASE WHEN regexp_full_match(r_customer_id, '[+-]?[0-9]+') THEN TRY_CAST(r_customer_id AS BIGINT) END AS customer_id,
        CASE WHEN regexp_full_match(r_product_id, '[+-]?[0-9]+') THEN TRY_CAST(r_product_id AS BIGINT) END AS product_id,
        CASE WHEN regexp_full_match(r_quantity, '[+-]?[0-9]+') THEN TRY_CAST(r_quantity AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(r_price, '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})') THEN TRY_CAST(r_price AS DECIMAL(12, 2)) END AS price,
        CASE WHEN regexp_full_match(r_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r_order_date AS DATE) END AS order_date
    FROM csv_raw
),
csv_classified AS (
    SELECT *,
        CASE WHEN regexp_full_match(txt, '\s*') OR txt = 'order_id,customer_id,product_id,quantity,price,order_date' THEN 'skipped'
             WHEN n_fields > 6 THEN 'rejected'
             WHEN (r_order_id IS NOT NULL AND order_id IS NULL) OR (r_customer_id IS NOT NULL AND customer_id IS NULL)
               OR (r_product_id IS NOT NULL AND product_id IS NULL) OR (r_quantity IS NOT NULL AND quantity IS NULL)
               OR (r_price IS NOT NULL AND price IS NULL) THEN 'rejected'
             WHEN r_order_date IS NOT NULL AND order_date IS NULL THEN 'rejected'
             ELSE 'kept' END AS status,
        CASE WHEN regexp_full_match(txt, '\s*') OR txt = 'order_id,customer_id,product_id,quantity,price,order_date' THEN NULL
             WHEN n_fields > 6 THEN 'too_many_fields'
             WHEN (r_order_id IS NOT NULL AND order_id IS NULL) OR (r_customer_id IS NOT NULL AND customer_id IS NULL)
               OR (r_product_id IS NOT NULL AND product_id IS NULL) OR (r_quantity IS NOT NULL AND quantity IS NULL)
               OR (r_price IS NOT NULL AND price IS NULL) THEN 'bad_number'
             WHEN r_order_date IS NOT NULL AND order_date IS NULL THEN 'bad_date'
             END AS reason
    FROM csv_typed
)
