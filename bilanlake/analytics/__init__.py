"""Reports on the mart: sectors, risk, company trajectories, peer comparisons and the dashboard."""
