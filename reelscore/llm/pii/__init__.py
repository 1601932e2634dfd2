"""Finding and masking personal data. `detector` is the way in."""
