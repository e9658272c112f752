SELECT *, CASE WHEN email LIKE '%@%' THEN email ELSE 'INVALID' END AS email_clean,
    coalesce(phone, 'UNKNOWN') AS phone_clean
FROM customer_contacts
