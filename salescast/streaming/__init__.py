"""Restartable streaming jobs over arriving uploads, requests, texts and replies."""
