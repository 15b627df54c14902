SELECT location_id, ip_address, city FROM locations
