"""DataFrame operators: ticket reports, resolution metrics, keyword selection."""
