"""The analyses: retail, hotel, integrity, normalisation, loading, approximations, models."""
