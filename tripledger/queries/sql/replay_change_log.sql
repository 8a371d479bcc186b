{{change_effects}}
