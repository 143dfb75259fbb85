"""DataFrame-to-DataFrame operators: audit reports, key quality, changes,
pickup selection, log analytics and feed reconciliation."""
