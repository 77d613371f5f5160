"""Point-in-time features: standings lookups, snapshots, the feature matrix and datasets."""
