"""Text fingerprinting and near-duplicate clustering."""
