"""Planning, pricing and serving requests."""
