"""End-to-end report jobs that read CSV files and publish analyses and chart-ready tables."""
