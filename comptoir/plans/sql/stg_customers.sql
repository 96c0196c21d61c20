-- Every raw customer row with its city label.
SELECT customer_id, customer_city AS city, customer_state AS etat,
       ifnull(city, '') || ' - ' || ifnull(etat, '') AS city_etat
FROM raw_customers
