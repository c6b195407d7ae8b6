"""Streaming monitors that update stored metrics as extract files arrive, even out of order or arbitrarily late."""
