"""Spatial joins and clustering, implemented with equi-joins to avoid cross joins."""
