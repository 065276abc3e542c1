"""Seeded synthetic orders for demonstrations and load tests."""
