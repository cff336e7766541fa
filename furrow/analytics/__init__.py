"""Reports on weather, soil, field work and vegetation."""
