-- Current customer dimension: newest feed record per id, flattened, city overrides applied.
feed_flat AS (
    SELECT id, name, username, email, phone, website,
           address.street AS address_street, address.suite AS address_suite,
           address.city AS address_city, address.zipcode AS address_zipcode,
           address.geo.lat AS address_geo_lat, address.geo.lng AS address_geo_lng,
           company.name AS company_name, company.catchPhrase AS company_catchphrase,
           company.bs AS company_bs, fetched_at
    FROM customer_feed
),
feed_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
        FROM feed_flat WHERE id IS NOT NULL
    ) WHERE rn = 1
),
current_customers AS (
    SELECT l.id, l.name, l.username, l.email, l.phone, l.website, l.address_street, l.address_suite,
           CASE WHEN o.id IS NOT NULL THEN o.city ELSE l.address_city END AS address_city,
           l.address_zipcode, l.address_geo_lat, l.address_geo_lng,
           l.company_name, l.company_catchphrase, l.company_bs
    FROM feed_latest l LEFT JOIN city_overrides o ON l.id = o.id
)
