"""Financial statement models: predictions, projections, indices, peers and anomaly detection."""
