"""Build the dashboard mart from raw rows: stage, categorise, join category names, publish and export."""
