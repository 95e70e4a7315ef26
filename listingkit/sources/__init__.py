"""Reading pages and layer tables, extracting listing cards, writing layers."""
