"""Single-step DataFrame transformations over working-name frames."""
