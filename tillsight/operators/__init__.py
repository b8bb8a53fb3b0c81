"""Reports implemented as DataFrame transformations. ``queries`` runs each on a directory of tables."""
