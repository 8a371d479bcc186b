WITH {{loaded_details}}
SELECT seq, kind, booking_id, outcome, provider_before, provider_after FROM detail_outcomes
