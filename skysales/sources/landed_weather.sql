-- Current weather per requested city: latest usable response, parsed field by field.
usable_responses AS (
    SELECT * FROM weather_responses
    WHERE status < 400 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
),
chosen_responses AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY requested_city ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM usable_responses
    ) WHERE rn = 1
),
landed_weather AS (
    SELECT requested_city, request_id,
        CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS city,
        CASE WHEN json_type(body, '$.base') = 'VARCHAR' THEN json_extract_string(body, '$.base') END AS base,
        CASE WHEN json_type(body, '$.visibility') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.visibility') AS BIGINT) END AS visibility,
        CASE WHEN json_type(body, '$.dt') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.dt') AS BIGINT) END AS dt,
        CASE WHEN json_type(body, '$.timezone') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.timezone') AS BIGINT) END AS timezone,
        CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.id') AS BIGINT) END AS city_id,
        CASE WHEN json_type(body, '$.cod') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.cod') AS BIGINT) END AS cod,
        CASE WHEN json_type(body, '$.coord.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.coord.lon') AS DOUBLE) END AS coord_lon,
        CASE WHEN json_type(body, '$.coord.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.coord.lat') AS DOUBLE) END AS coord_lat,
        CASE WHEN json_type(body, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.main.temp') AS DOUBLE) END AS main_temp,
        CASE WHEN json_type(body, '$.main.feels_like') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.main.feels_like') AS DOUBLE) END AS main_feels_like,
        CASE WHEN json_type(body, '$.main.temp_min') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.main.temp_min') AS DOUBLE) END AS main_temp_min,
        CASE WHEN json_type(body, '$.main.temp_max') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.main.temp_max') AS DOUBLE) END AS main_temp_max,
        CASE WHEN json_type(body, '$.main.pressure') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.main.pressure') AS BIGINT) END AS main_pressure,
        CASE WHEN json_type(body, '$.main.humidity') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.main.humidity') AS BIGINT) END AS main_humidity,
        CASE WHEN json_type(body, '$.wind.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.wind.speed') AS DOUBLE) END AS wind_speed,
        CASE WHEN json_type(body, '$.wind.deg') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.wind.deg') AS BIGINT) END AS wind_deg,
        CASE WHEN json_type(body, '$.clouds.all') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.clouds.all') AS BIGINT) END AS clouds_all,
        CASE WHEN json_type(body, '$.sys.country') = 'VARCHAR' THEN json_extract_string(body, '$.sys.country') END AS sys_country,
        CASE WHEN json_type(body, '$.weather') = 'ARRAY' THEN
            from_json(json_extract(body, '$.weather'), '[{"id": "BIGINT", "main": "VARCHAR", "description": "VARCHAR", "icon": "VARCHAR"}]')
        END AS conditions
    FROM chosen_responses
)
