"""Models trained on the shop's tables. ``queries`` runs each model against a data directory."""
