"""Row-level rules and table-level invariants."""
