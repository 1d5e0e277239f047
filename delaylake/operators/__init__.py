"""DataFrame -> DataFrame operators; identical for batch and streaming input where they are narrow."""
