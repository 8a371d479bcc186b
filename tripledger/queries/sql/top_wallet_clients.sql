SELECT last_name, first_name, wallet FROM travellers WHERE tier = 'ELITE' QUALIFY wallet = max(wallet) OVER ()
