WITH {{client_updates}}
FROM updated_clients
