"""The sales model and the reports and checks built on it."""
