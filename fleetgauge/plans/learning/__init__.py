"""Jobs that fit models to sensor readings."""
