"""End-to-end batch jobs that publish several tables in dependency order."""
