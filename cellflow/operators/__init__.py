"""DataFrame-to-DataFrame operators over cells, wide rows, upsert logs, runs and trips."""
