WITH {{stored_credits}},
{{stored_parents}}
SELECT client_id, n_credited, opening_wallet, wallet FROM (
    {{credited_clients}}
)
