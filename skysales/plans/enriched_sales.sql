-- The wide table: sales lines x condition rows, calendar columns, ten totals (needs user_conditions).
wide_base AS (
    SELECT u.* EXCLUDE (condition_pos, icon),
        s.order_id, s.product_id, s.quantity, s.price, s.order_date,
        CAST(day(s.order_date) AS INTEGER) AS order_date_day,
        CAST(month(s.order_date) AS INTEGER) AS order_date_mnth,
        CAST(isodow(s.order_date) - 1 AS INTEGER) AS order_date_week,
        CAST(year(s.order_date) AS INTEGER) AS order_date_year,
        strftime(s.order_date, '%Y-%m') AS order_date_yr_mnth
    FROM purchase_lines s JOIN user_conditions u ON s.customer_id = u.id
),
enriched_sales AS (
    SELECT *,
        CAST(coalesce(sum(price) OVER (PARTITION BY id), 0) AS DOUBLE) AS total_price_per_customer,
        CASE WHEN count(price) OVER (PARTITION BY id) > 0
             THEN CAST(sum(price) OVER (PARTITION BY id) AS DOUBLE) / count(price) OVER (PARTITION BY id) END AS avg_price_per_customer,
        CAST(coalesce(sum(CAST(order_id AS DECIMAL(38, 0))) OVER (PARTITION BY id), 0) AS DECIMAL(38, 0)) AS total_orders_per_customer,
        count(order_id) OVER (PARTITION BY id) AS times_orders_per_customer,
        CAST(coalesce(sum(price) OVER (PARTITION BY main_status), 0) AS DOUBLE) AS total_price_per_main_w,
        CAST(coalesce(sum(price) OVER (PARTITION BY description), 0) AS DOUBLE) AS total_price_per_desc_w,
        CAST(coalesce(sum(price) OVER (PARTITION BY main_temp), 0) AS DOUBLE) AS total_price_per_temp,
        CAST(coalesce(sum(price) OVER (PARTITION BY main_pressure), 0) AS DOUBLE) AS total_price_per_pressure,
        CAST(coalesce(sum(price) OVER (PARTITION BY main_humidity), 0) AS DOUBLE) AS total_price_per_humidity,
        CAST(coalesce(sum(price) OVER (PARTITION BY sys_country), 0) AS DOUBLE) AS total_price_per_cntry
    FROM wide_base
)
