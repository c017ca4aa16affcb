"""Readers and writers for raw deliveries, ingested tables, published outputs and serving copies."""
