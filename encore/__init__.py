"""encore: a quality-gated music catalogue and awards warehouse on Spark."""
