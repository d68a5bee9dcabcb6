"""Domain constants and reusable Catalyst column expressions."""
