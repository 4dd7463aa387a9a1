"""Jobs that compose the operators, validate their results and keep the store up to date."""
