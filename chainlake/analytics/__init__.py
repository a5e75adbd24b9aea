"""Account, token and market reports computed from raw events."""
