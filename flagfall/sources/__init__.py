"""Storage layer: the landing folder, Bronze, lookup tables and warehouse tables."""
