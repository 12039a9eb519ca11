"""Reports and exports built from the ``repos`` table."""
