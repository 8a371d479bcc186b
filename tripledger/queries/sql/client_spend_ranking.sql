SELECT row_number() OVER (ORDER BY sum(price) DESC NULLS FIRST, client_id) AS position,
       client_id, last_name, first_name, sum(price)::DECIMAL(18, 2) AS total_spent
FROM bookings JOIN trips USING (trip_id) JOIN travellers USING (client_id)
GROUP BY client_id, last_name, first_name
