WITH RECURSIVE holdings AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact FROM customer_contacts WHERE trim(email, ' ') LIKE '_%@%_'
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM customer_contacts
    WHERE length(digits) >= 7
), shared AS (
    SELECT * FROM holdings WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM customer_contacts WHERE customer_id IS NOT NULL
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r
    JOIN shared a ON a.customer_id = r.other
    JOIN shared b ON b.contact = a.contact
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
