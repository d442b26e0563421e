-- Restaurant dimension: the source table unchanged.
SELECT restaurant_id, name, city, country, address, opening_date, phone FROM restaurants
