"""DataFrame-to-DataFrame operators of staging, conversion and the mart."""
