"""Readers and writers for the API, input tables, landing zone, warehouse tables and exports."""
