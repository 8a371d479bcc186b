SELECT tier, count(tier) AS n_clients FROM travellers GROUP BY tier
