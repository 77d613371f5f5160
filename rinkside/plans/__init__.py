"""End-to-end pipelines that chain loaders, snapshots and models."""
