SELECT b.seq, b.booking_id, count(d.seq) AS n_details, min(d.received_at) AS first_detail_at, count(d.seq) = 0 AS overdue
FROM booking_feed b LEFT JOIN detail_feed d
    ON d.booking_id = b.booking_id AND d.received_at BETWEEN b.received_at AND b.received_at + INTERVAL 48 HOURS
WHERE b.booking_id IS NOT NULL GROUP BY b.seq, b.booking_id
