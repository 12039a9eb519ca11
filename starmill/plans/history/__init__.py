"""Change history and rollback for data loads."""
