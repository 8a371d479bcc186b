-- Cutting the log into batches changes what no row does.
{{change_effects}}
