"""Standard business reports. Each can run on either raw lines or a stored star schema."""
