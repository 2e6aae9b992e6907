"""Sites and their weather stations."""
