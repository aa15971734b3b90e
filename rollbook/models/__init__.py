"""The fiscal capacity regression, its diagnostics, and alternative models."""
