"""Complete jobs: each reads a table folder and returns (or writes) its result."""
