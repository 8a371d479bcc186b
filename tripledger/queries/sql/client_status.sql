SELECT client_id, wallet, tier FROM travellers
