"""Jobs that clean and validate raw readings and logger lines."""
