WITH {{stored_credits}}
SELECT booking_id, client_id, cashback_pct, cashback FROM credits
