SELECT * FROM stores
WHERE store_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY store_id
    ORDER BY _ingested_at DESC, store_name DESC NULLS LAST, store_region DESC NULLS LAST, country DESC NULLS LAST
)
