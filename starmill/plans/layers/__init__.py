"""The silver and gold layers."""
