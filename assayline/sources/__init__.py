"""Read landing files and raw tables, and publish output tables."""
