"""Pipeline from raw history to the mart: snapshot selection, cleaning, enrichment, publishing."""
